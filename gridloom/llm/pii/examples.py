"""Synthetic annotated sentences for training when no labeled data is available.

Each sentence embeds one value, either PII or a hard negative, among random words. No real personal data is used:
digits and letters are randomly generated, except for published test card and bank account numbers.
"""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.columns import named

# Each placeholder in a template is replaced with a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
_PREFIX_TEMPLATES = (
    "|^~~~ ~~~~~ |~~~~~~ ~~ ~~~, |~~~~ ~~~~.\n|~~~ ~~~~~~~ (|^^^^^!! |~~~~~ ## "
)
_SUFFIX_TEMPLATES = "| ~~~ ~~~~~|. ^~~ ~~~~|, ~~~~ ~~|\n^~~~~|) ~~~|!! ^^^| ## ~~~~"

# Each entry is (is PII, context cues that may precede the value, value templates). Alternatives are pipe-delimited.
_TEMPLATE_FAMILIES = (
    (
        True,
        "|",
        "################|#### #### #### ####|####-####-####-####|#### ###### #####|378282246310005",
    ),
    (
        True,
        "card |Visa: |account no. |Konto |tarjeta ",
        "#############|###############|################|##################",
    ),
    (
        True,
        "|IBAN |account: ",
        "GB82 WEST 1234 5698 7654 32|DE89 3704 0044 0532 0130 00|NL91ABNA0417164300",
    ),
    (True, "IBAN |IBAN: ", "^^## #### #### #### #### ##|^^##^^^^##########"),
    (True, "|", "(###) ###-####|###-###-####|###.###.####|+1 (###) ###-####"),
    (True, "|", "0# ## ## ## ##|0## #### ####|(0##) #######"),
    (
        True,
        "tel. |Phone: |call me on |Telefon |fax |móvil ",
        "###-####|##########|### ### ###|0###/######|(###) ###-####",
    ),
    (True, "|", "###-##-####"),
    (
        True,
        "SSN |social security number: |passport no. ",
        "###-##-####|#########|### ## ####",
    ),
    (
        True,
        "|from |client ",
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%|2001:db8::%%%%:%%|fe80::%%%%:%%%%:%%%%",
    ),
    (
        True,
        "|mail |contact: ",
        "~~é~~.##@~~~~~.example.com|ü~~~@example.org|~~ñ~~~~~.~~~~@mail#.example.net",
    ),
    (
        True,
        "|mail |write to ",
        "~~~~~ [at] example [dot] com|~~~.~~~~(at)example.org|~~~~## at example dot net",
    ),
    (
        True,
        'token = "|api_key=|secret: |Bearer |TOKEN = ',
        f"{'%' * 32}|{'%' * 40}|{'*' * 24}|{'*' * 20}/{'*' * 22}=",
    ),
    (True, 'password: |pwd=|password = "', "^~~~~##!|~~~~~~####|************"),
    (
        True,
        "|key |use ",
        f"AKIA^^^#^^^^#^^^^^^^|ghp_#{'*' * 35}|sk-#{'*' * 31}|xoxb-###########-{'*' * 24}",
    ),
    (
        False,
        "|on |since |Date: ",
        "19##-0#-1#|20##-1#-0# ##:##:##|1#.0#.20##|0#/2#/19##|19##-20##|##:##:##|20##0#1#",
    ),
    (
        False,
        "|about |total: ",
        "## ### ###|###.###.###|#######|########|#########|0.################|#.##########",
    ),
    (
        False,
        "|",
        "## ## ## ##|19## 19## 20## 20##|##########|1############|978##########|####.#####",
    ),
    (False, "$|€ |£", "### ### ###|##########|##.###.###"),
    (
        False,
        "order |invoice no. |tracking number |serial: |SKU |part ",
        "################|###-###-####|###-##-####",
    ),
    (
        False,
        "order |ref. |tracking: |EAN ",
        "#### #### #### ####|^^############|#############|0#########",
    ),
    (False, "ISBN |ISBN: ", "978-#-###-#####-#|978##########|0-###-#####-#"),
    (False, "|version |build ", "##.##.####|##.#.#####.###|~~~~~@#.#.##|~~~~@~~~~~~"),
    (
        False,
        '|commit |sha256: |id = "',
        f"{'%' * 32}|{'%' * 40}|{'%' * 64}|%%%%%%%%-%%%%-%%%%-%%%%-{'%' * 12}",
    ),
    (
        False,
        "|see |https://example.com/",
        "~~~~~~/~~~~~~~~/20##/~~~~-~~~~~~|~~~~~_~~~~~~~_~~~~~~_v#|~~~~/##########",
    ),
    (
        False,
        '|Note: |name = "|mode=',
        f"{'~' * 22}|^~~~~~~~|~~~~^~~~~^~~~~~~^~~~~~~#|~~~~~~.~~~|~~~~(~~~#)",
    ),
    (False, "|", f"~~~~~~ at ~~~~~~.com|^^##^^^^^^^^####|~~~::add|{'*' * 28}"),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and its PII `spans`, in the schema expected by `redaction.fit`."""
    is_pii, cues, value_templates = (
        F.lit(list(column))[F.col("family")]
        for column in zip(*_TEMPLATE_FAMILIES, strict=True)
    )
    template_cols = named(
        personal=is_pii,
        cues=cues,
        shapes=value_templates,
        openings=F.lit(_PREFIX_TEMPLATES),
        endings=F.lit(_SUFFIX_TEMPLATES),
    )
    segment_cols = named(
        before=f"concat({_sample_template_sql('openings')}, {_sample_template_sql('cues')})",
        value=_sample_template_sql("shapes"),
        after=_sample_template_sql("endings"),
    )
    span_sql = (
        "named_struct('start', length(before), 'end', length(before) + length(value))"
    )
    return (
        spark.range(count)
        .selectExpr(
            f"xxhash64(id, {seed}) AS draw",
            f"int(id % {len(_TEMPLATE_FAMILIES)}) AS family",
        )
        .select("draw", *template_cols)
        .select("personal", *segment_cols)
        .selectExpr(
            """concat(before, value, if(endswith(before, '"'), '"', ''), after) AS text""",
            f"if(personal, array({span_sql}), array()) AS spans",
        )
    )


def _sample_template_sql(template_col: str) -> str:
    """Build SQL that samples a template from a pipe-delimited column and fills in its placeholders."""
    options_sql = f"split({template_col}, '[|]')"
    template_sql = (
        f"{options_sql}[pmod(hash(draw, '{template_col}'), size({options_sql}))]"
    )
    placeholder_cases = " ".join(
        f"WHEN '{placeholder}' THEN substr('{alphabet}', pmod(hash(draw, '{template_col}', at), {len(alphabet)}) + 1, 1)"
        for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
    )
    return f"array_join(transform(split({template_sql}, ''), (sign, at) -> CASE sign {placeholder_cases} ELSE sign END), '')"
