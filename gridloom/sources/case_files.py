"""Case definitions from YAML files. One file holds shared settings and any number of cases."""

import json
import math
from collections.abc import Iterator

import pandas as pd
import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom import schemas
from gridloom.conventions import (
    DEFAULT_FACTOR_ZONE,
    DEFAULT_ROUND_TRIP_EFFICIENCY,
    DEFAULT_WEATHER_YEAR,
)
from gridloom.functions import finite, formulas, lookup
from gridloom.functions.finance import fuel_price
from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_ZONE_FIELDS = "demand_zones: array<string>, capacity_factor_zone: string"
_DOUBLE_MAP_TYPE = "map<string, double>"
# Of these, only the first that a file has counts.
_FUEL_PRICE_KEYS = (
    "gas_price_dkk_per_gj_fuel",
    "gas_price_dkk_per_mwh_fuel",
    "gas_price_eur_per_mwh_fuel",
)

# The keys of a case file.
_SETTINGS_SCHEMA = {
    "investment_periods": "array<int>",
    "climate_years": "array<smallint>",
    "active_model": "string",
    "model_cases": f"map<string, struct<{_ZONE_FIELDS}, regions: map<string, struct<{_ZONE_FIELDS}>>, "
    f"interconnectors: {schemas.INTERCONNECTORS}>>",
    "period_weights": _DOUBLE_MAP_TYPE,
    "discount_rate": "double",
    "eurdkk": "double",
    **dict.fromkeys(_FUEL_PRICE_KEYS, _DOUBLE_MAP_TYPE),
    "load_shedding": "struct<variable_cost_eur_per_mwh: double, max_capacity_mw: double>",
    "capacity_limits_mw": _DOUBLE_MAP_TYPE,
    "battery_technologies": "map<string, struct<duration_hours: double, round_trip_efficiency: double, "
    "investable_periods: array<int>>>",
}

# What a file that leaves a key out is taken to say.
_DEFAULTS = {
    "climate_years": [DEFAULT_WEATHER_YEAR],
    "active_model": "DK",
    "model_cases": {
        "DK": {
            "demand_zones": ["DKE1", "DKW1"],
            "capacity_factor_zone": DEFAULT_FACTOR_ZONE,
        }
    },
    "eurdkk": 1,
    "battery_technologies": {},
}


def parse_case_files(files: DataFrame) -> DataFrame:
    """Per `path` and `content`: the file's settings, named as in `model_cases`, or the `reason` against it."""
    settings = (
        files.select("path", "content")
        .mapInPandas(_convert_to_json, "path string, document string, reason string")
        .select(
            "path",
            "reason",
            F.inline(
                F.array(F.from_json("document", schemas.to_ddl(_SETTINGS_SCHEMA)))
            ),
        )
    )
    stored = {
        "period_weights": "map_entries(period_weights)",
        "gas_dkk_per_gj": "map_entries(gas_price_dkk_per_gj_fuel)",
        "gas_dkk_per_mwh": "map_entries(gas_price_dkk_per_mwh_fuel)",
        "gas_eur_per_mwh": "map_entries(gas_price_eur_per_mwh_fuel)",
        "voll": "load_shedding.variable_cost_eur_per_mwh",
        "shedding_max_mw": "load_shedding.max_capacity_mw",
        "capacity_limits": "map_entries(capacity_limits_mw)",
        "batteries": _map_to_array_sql(
            "battery_technologies",
            "duration_hours",
            "round_trip_efficiency",
            "investable_periods",
        ),
    }
    reason = f"""CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN NOT map_contains_key(model_cases, active_model) THEN 'unknown_active_model'
        WHEN exists(investment_periods, period -> {lookup("period_weights", "period")} IS NULL) THEN 'missing_weight'
        WHEN exists(investment_periods, period -> {finite(fuel_price("period"))} IS NULL) THEN 'missing_fuel_price'
    END"""
    typed = {
        name: f"CAST({value} AS {schemas.MODEL_CASES[name]})"
        for name, value in stored.items()
    }
    return settings.withColumns(formulas(**typed)).withColumns(formulas(reason=reason))


def extract_cases(parsed: DataFrame, edition: str | None = None) -> DataFrame:
    """The accepted files' cases in the shape of `model_cases`, each with its `path` and whether it is `active`."""
    cases = (
        parsed.where("reason IS NULL")
        .selectExpr("*", "explode(model_cases) AS (scenario, definition)")
        .select("*", "definition.*")
        .withColumns(
            formulas(
                edition=F.lit(edition),
                active="scenario = active_model",
                regions=_map_to_array_sql(
                    "regions", "demand_zones", "capacity_factor_zone"
                ),
            )
        )
    )
    return schemas.conform(
        cases, {**schemas.MODEL_CASES, "path": "string", "active": "boolean"}
    )


def _map_to_array_sql(mapping: str, *fields: str) -> str:
    values = ", ".join(f"entry.value.{name}" for name in fields)
    return f"transform(map_entries({mapping}), entry -> struct(entry.key, {values}))"


def _convert_to_json(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    class Loader(yaml.SafeLoader):
        """Leaves scalars as text, so that the zone NO is not false and 5e5 is a number like any other."""

    for kind in ("bool", "int", "float", "timestamp", "value"):
        Loader.add_constructor(f"tag:yaml.org,2002:{kind}", Loader.construct_yaml_str)

    def read(content: bytes | str) -> tuple[str | None, str | None]:
        try:
            return json.dumps(_parse_settings(yaml.load(content, Loader))), None
        except (yaml.YAMLError, RecursionError):
            return None, "invalid_yaml"
        except ValueError as error:
            return None, str(error)

    for batch in batches:
        rows = [
            (path, *read(content)) for path, content in batch.itertuples(index=False)
        ]
        yield pd.DataFrame(rows, columns=["path", "document", "reason"])


def _parse_settings(settings: object) -> dict:
    by_period = _mapping_parser(_parse_year, _parse_number)
    years = _list_parser(_parse_year)
    fuel = next(
        (
            key
            for key in _FUEL_PRICE_KEYS
            if _require_type(settings, dict).get(key) is not None
        ),
        _FUEL_PRICE_KEYS[-1],
    )
    battery = _record_parser(
        {
            "round_trip_efficiency": DEFAULT_ROUND_TRIP_EFFICIENCY,
            "investable_periods": None,
        },
        duration_hours=_parse_number,
        round_trip_efficiency=_parse_number,
        investable_periods=years,
    )
    return _record_parser(
        _DEFAULTS,
        investment_periods=years,
        climate_years=years,
        active_model=_parse_name,
        model_cases=_mapping_parser(_parse_name, _parse_case),
        period_weights=by_period,
        discount_rate=_parse_number,
        eurdkk=_parse_number,
        **{fuel: by_period},
        load_shedding=_record_parser(
            {}, variable_cost_eur_per_mwh=_parse_number, max_capacity_mw=_parse_number
        ),
        capacity_limits_mw=_mapping_parser(_parse_name, _parse_number),
        battery_technologies=_mapping_parser(_parse_name, battery),
    )(settings)


def _parse_case(case: object) -> dict:
    zones = {
        "demand_zones": _list_parser(_parse_name),
        "capacity_factor_zone": _parse_name,
    }
    regions = {"regions": _mapping_parser(_parse_name, _record_parser({}, **zones))}
    layout = zones if _require_type(case, dict).get("regions") is None else regions
    links = _list_parser(
        _record_parser(
            {"name": None},
            name=_parse_name,
            bus0=_parse_name,
            bus1=_parse_name,
            capacity_mw=_parse_number,
        )
    )
    defaults = {"capacity_factor_zone": DEFAULT_FACTOR_ZONE, "interconnectors": []}
    return _record_parser(defaults, interconnectors=links, **layout)(case)


def _record_parser(defaults: dict, /, **readers):
    """A reader of mappings with these keys, which are required unless they have a default."""

    def read(found: object) -> dict:
        if missing := sorted(
            readers.keys() - _require_type(found, dict).keys() - defaults.keys()
        ):
            raise ValueError(f"missing_key:{missing[0]}")
        return {
            key: (
                defaults[key]
                if found.get(key) is None and key in defaults
                else reader(found[key])
            )
            for key, reader in readers.items()
        }

    return read


def _mapping_parser(read_key, read_value):
    return lambda found: {
        read_key(key): read_value(value)
        for key, value in _require_type(found, dict).items()
    }


def _list_parser(read_item):
    return lambda found: (
        []
        if found is None
        else [read_item(item) for item in _require_type(found, list)]
    )


def _require_type(found: object, kind: type):
    if not isinstance(found, kind):
        raise ValueError("wrong_layout")
    return found


def _parse_name(found: object) -> str:
    return _require_type(found, str)


def _parse_number(found: object) -> float:
    try:
        number = float(_parse_name(found))
    except ValueError:
        number = math.nan
    if not math.isfinite(number):
        raise ValueError("unreadable_number")
    return number


def _parse_year(found: object) -> int:
    year = _parse_number(found)
    if not year.is_integer() or abs(year) >= 2**15:
        raise ValueError("unreadable_number")
    return int(year)
