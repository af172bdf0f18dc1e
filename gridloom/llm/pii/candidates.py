"""Regexes that generate candidate PII spans, and the features used to classify ambiguous candidates."""

from typing import NamedTuple

from gridloom.llm.pii.sql import substring_utf32, let, prefix_scan, encode_utf32


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII, applied only to texts that pass the cheap prefilter `needs`.

    If the validation predicate `certain` is set, matches that satisfy it are accepted as PII without scoring and
    the rest are dropped. Otherwise, every match is a candidate for the model.
    """

    kind: str
    needs: str
    pattern: str
    certain: str | None = None


_LUHN_CHECK = """aggregate(
    transform(split(reverse(digits), ''), (digit, at) -> int(digit) * (1 + at % 2)), 0,
    (total, term) -> total + term % 10 + int(term / 10)) % 10 = 0"""
_IBAN_CHECK = """aggregate(
    split(replace(concat(substr(value, 5), left(value, 4)), ' '), ''), 0,
    (rest, sign) -> (rest * if(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1"""

# Lookbehinds stop a pattern from restarting inside a long run, and possessive quantifiers prevent stack overflows.
# Stricter patterns come first because they determine the kind when several patterns match the same span.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "has_at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        certain="forall(split(value, '[.]'), part -> double(part) <= 255)",
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"[0-9](?:[ -]?[0-9])++",
        certain=f"if(length(digits) BETWEEN 16 AND 19, {_LUHN_CHECK}, false)",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain="length(digits) BETWEEN 8 AND 15",
    ),
    CandidateGenerator(
        "mailbox",
        "has_at",
        r"(?<![\pL\pM\pN._%+-])[\pL\pM\pN._%+-]++@[\pL\pN-]++(?:\.[\pL\pN-]++)*+",
    ),
    CandidateGenerator(
        "mailbox",
        "has_spelled_sign",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++){1,4}",
    ),
    CandidateGenerator(
        "ipv6",
        "has_colon",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "account",
        "has_digit",
        r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{1,4})?)(?!\d)",
    ),
    CandidateGenerator(
        "iban",
        "has_digit",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "national_id", "has_digit", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "local_phone",
        "has_digit",
        r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "local_phone",
        "has_digit",
        r"(?<![\w+])(?:\(\d{2,5}\) ?)?\d{2,5}(?:[ ./-]?\d{2,4}){2,4}(?!\d)",
    ),
    CandidateGenerator("secret", "has_digit", r"(?<![\w/+-])[\w/+-]{20,}+={0,2}"),
    CandidateGenerator(
        "secret",
        "has_colon OR has_equals",
        r"(?<=[=:][ \x22\x27]{0,2})[^\s\x22\x27=:/][^\s\x22\x27,;&]{5,}+",
    ),
)
PII_KINDS = tuple(dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS))
RULE_BASED_KINDS = tuple(
    generator.kind for generator in CANDIDATE_GENERATORS if generator.certain
)

_PREFILTERS = {
    "has_digit": "body RLIKE '[0-9]'",
    "has_at": "contains(body, '@')",
    "has_colon": "contains(body, ':')",
    "has_equals": "contains(body, '=')",
    "has_spelled_sign": r"body RLIKE r'(?i)[\[( ](?:at[\])]|dot[\]) ])'",
}

_CONTEXT_CHARS = 32
_PROXIMITY_PATTERN = r"\b\D{0,16}\z"

# Binary features over a candidate's `kind`, `value` and `digits`, and the lowercased context `before` and `after` it.
FEATURES = {
    **{
        f"is_{kind}": f"kind = '{kind}'"
        for kind in PII_KINDS
        if kind not in RULE_BASED_KINDS
    },
    **{
        f"has_{count}_digits": f"length(digits) >= {count}"
        for count in (1, 7, 9, 10, 12, 14, 15, 16, 17)
    },
    **{f"has_{count}_chars": f"length(value) >= {count}" for count in (10, 20, 32)},
    "passes_luhn": f"if(length(digits) BETWEEN 12 AND 19, {_LUHN_CHECK}, false)",
    "passes_iban_check": f"if(kind = 'iban', {_IBAN_CHECK}, false)",
    "only_digits": "value = digits",
    "only_hex": r"value RLIKE r'^[\p{XDigit}-]++$'",
    "mixed_case": "value RLIKE '[a-z][A-Z]'",
    "trunk_prefix": "value RLIKE '^[+(0]'",
    "has_space": "contains(value, ' ')",
    "has_hyphen": "contains(value, '-')",
    "has_dot": "contains(value, '.')",
    "has_slash": "contains(value, '/')",
    "has_bracket": r"value RLIKE r'[\[(]'",
    "like_date": r"value RLIKE r'^(?:(?:19|20)\d\d\D\d\d\D\d\d|\d\d\D\d\d\D(?:19|20)\d\d)(?!\d)'",
    "ends_like_phone": r"value RLIKE r'(?<!\d)\d{3}[ .-]\d{4}$'",
    "grouped_like_id": r"value RLIKE r'^\d{3}-\d\d-\d{4}$'",
    "grouped_like_address": "value RLIKE '::|[^:]{3}:'",
    "spells_dot": r"value RLIKE r'(?i)\bdot\b'",
    "key_prefix": "value RLIKE '^(?:AKIA|AIza|gh[opsu]_|[sr]k[-_]|xox[abp]-|eyJ)'",
    "phone_cue": rf"before RLIKE r'\b(?:tel|t[eé]l[eé]\pL+|phone|mobile?|m[oó]vil|cell|fax|call|dial|handy){_PROXIMITY_PATTERN}'",
    "payment_cue": rf"before RLIKE r'\b(?:card|visa|mastercard|amex|account|iban|karte|konto|carte|tarjeta){_PROXIMITY_PATTERN}'",
    "identity_cue": rf"before RLIKE r'\b(?:ssn|social security|passport|tax id|national id){_PROXIMITY_PATTERN}'",
    "secret_cue": r"before RLIKE r'(?:token|secret|passw(?:or)?[dt]|pwd|(?:api|access|private).?key|bearer)\W{1,16}\z'",
    "mail_cue": r"before RLIKE r'\b(?:e?-?mail|contact|write|reach)\b'",
    "catalogue_cue": r"before RLIKE r'\b(?:isbn|ean|order|invoice|tracking|serial|sku|part|patent|version|build|commit"
    rf"|sha\d*|md5|checksum|uuid|timestamp|pages|ref){_PROXIMITY_PATTERN}'",
    "amount_cue": r"before RLIKE r'(?<!\S)[$€£] ?\z' "
    r"OR after RLIKE r'^ ?(?:[%€](?!\S)|(?:eur|usd|km|kg|bytes|people)\b)'",
    "inside_number": r"before RLIKE r'\d[.,:/-]\z' OR after RLIKE r'^[.,:/-]\d'",
    "inside_path": r"before RLIKE r'/\z' OR after RLIKE r'^(?:/|\.[a-z])'",
    "quoted": r"before RLIKE r'[\x22\x27]\z'",
}


def candidates(text: str) -> str:
    """Build SQL for the candidate spans in a non-null text, as structs of `kind`, `start`, `end` and `features`.

    Each generator yields its leftmost non-overlapping matches. Offsets are in code points, and `end` is exclusive.
    Bit n of `features` holds the n-th entry of `FEATURES`; the bitmask is null for rule-based spans.
    """
    searches_sql = ", ".join(
        f"if({prefilter}, struct('{kind}' AS kind, regexp_extract_all(body, r'{pattern}', 0) AS found, "
        f"{index} AS number), NULL)"
        for index, (kind, prefilter, pattern, _) in enumerate(CANDIDATE_GENERATORS)
    )
    split_cases = " ".join(
        f"WHEN {index} THEN split(body, r'{generator.pattern}')"
        for index, generator in enumerate(CANDIDATE_GENERATORS)
    )
    # Spark does not return match offsets, so derive them from the lengths of the matches and the gaps between them.
    end_offsets_sql = let(
        prefix_scan(
            "transform(search.found, (value, at) -> length(gaps[at]) + length(value))",
            "try_add",
        ),
        gaps=f"CASE search.number {split_cases} END",
    )
    match_sql = let(
        _match_struct_sql(),
        kind="search.kind",
        value="search.found[at]",
        start="stop - length(value)",
        digits="regexp_replace(value, '[^0-9]+', '')",
    )
    spans_sql = let(
        f"array_compact(flatten(transform(searches, search -> transform({end_offsets_sql}, (stop, at) -> {match_sql}))))",
        wide=encode_utf32("body"),
    )
    return let(
        f"if(size(searches) = 0, array(), {spans_sql})",
        body=text,
        **_PREFILTERS,
        searches=f"filter(array({searches_sql}), search -> size(search.found) > 0)",
    )


def _match_struct_sql() -> str:
    """Build SQL for one match's span struct, which is null if the match fails its generator's validation."""
    feature_bits_sql = ", ".join(
        f"if({predicate}, {1 << bit}L, 0L)"
        for bit, predicate in enumerate(FEATURES.values())
    )
    features_sql = let(
        f"aggregate(array({feature_bits_sql}), 0L, (mask, answer) -> mask + answer)",
        before=f"lower({substring_utf32('wide', f'greatest(start - {_CONTEXT_CHARS}, 0)', 'start')})",
        after=f"lower({substring_utf32('wide', 'stop', f'stop + {_CONTEXT_CHARS}')})",
    )
    validation_cases = " ".join(
        f"WHEN '{generator.kind}' THEN {generator.certain}"
        for generator in CANDIDATE_GENERATORS
        if generator.certain
    )
    nullable_features_sql = f"if(kind IN {RULE_BASED_KINDS}, NULL, {features_sql})"
    span_sql = f"named_struct('kind', kind, 'start', start, 'end', stop, 'features', {nullable_features_sql})"
    return f"if(CASE kind {validation_cases} ELSE true END, {span_sql}, NULL)"
