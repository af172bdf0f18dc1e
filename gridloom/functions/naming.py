"""SQL expressions for asset, derived scenario and folder names."""

from gridloom.conventions import SINGLE_BUS

FILE_NAME_SQL = "substring_index(path, '/', -1)"
PARENT_FOLDER_SQL = f"left(path, length(path) - length({FILE_NAME_SQL}) - 1)"

# Default location of a run in the output directory tree.
RUN_FOLDER_SQL = "concat_ws('/', 'output', scenario, concat('weather_', weather_year))"

_MAX_SLUG_LENGTH = 48


def build_asset_name(bus: str, local_name: str, is_multi_bus: str) -> str:
    """Return SQL for an asset name: `{bus}_{local_name}` in a multi-bus network, otherwise `local_name`."""
    return f"CASE WHEN {is_multi_bus} THEN concat({bus}, '_', {local_name}) ELSE {local_name} END"


def strip_bus_prefix(asset: str, bus: str) -> str:
    """Return SQL that strips the `{bus}_` prefix from an asset name, if present."""
    has_prefix = f"startswith({asset}, concat({bus}, '_'))"
    return f"CASE WHEN {has_prefix} THEN substring({asset}, length({bus}) + 2) ELSE {asset} END"


def infer_bus_from_name(asset: str, buses: str) -> str:
    """Return SQL that infers a missing bus in legacy results by longest prefix match, defaulting to `SINGLE_BUS`."""
    matching_buses = (
        f"filter({buses}, candidate -> startswith({asset}, concat(candidate, '_')))"
    )
    return f"coalesce(array_max({matching_buses}), '{SINGLE_BUS}')"


def forced_scenario(scenario: str, asset: str, extra_mw: str) -> str:
    """Return SQL for a forced-build scenario name. 1000 MW is formatted as `1000` and 12.5 MW as `12p5`."""
    decimal_str = f"CAST(try_cast({extra_mw} AS decimal(38, 6)) AS string)"
    mw_label = f"replace(trim(TRAILING '.' FROM trim(TRAILING '0' FROM {decimal_str})), '.', 'p')"
    return f"concat({scenario}, '_forced_', {asset}, '_plus_', {mw_label}, 'MW')"


def build_fixed_scenario_name(
    target: str, period: str, scenario: str, region: str, weather_year: str
) -> str:
    """Return SQL naming the scenario that dispatches a run's fleet (limited to `region` if not null) on `target`."""
    source = f"{scenario}, {region}, 'weather', string({weather_year})"
    return f"concat_ws('_', {target}, 'dispatch_fixed', string({period}), 'from', {source})"


def safe_folder_name(name: str) -> str:
    """Return SQL that converts any string to a short ASCII folder name.

    Scenario names can exceed file system limits or differ only in case, so a hash suffix prevents collisions.
    """
    slug = f"regexp_replace(left({name}, {_MAX_SLUG_LENGTH}), '[^A-Za-z0-9_]', '-')"
    return f"concat({slug}, '-', md5({name}))"
