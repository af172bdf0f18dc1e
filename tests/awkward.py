"""Generate a small test dataset full of edge cases. All data, including the corrupt files, is synthetic.

Only the tables' guaranteed constraints hold: keys are never null and result keys are unique. Values are multiples
of small powers of two, so that sums and ties are exact in floating point.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import product

from tests.support import LOADED_AT, to_cell_rows, to_line_rows, make_workbook

SCENARIOS = ["Base", "base", "Base ", "ø/ü:%=*'\"", "long " * 45, "", "007", "😀", "｡"]
BUSES = ["A", "A_B", "a", "Å", "electricity"]
ZONES = ["Z1", "z1", "Ø 2_x", "DKW1"]
YEARS = [1982, 2009]
PERIODS = [2025, 2030, 2040, 2050]
CARRIERS = {
    "wind": "wind",
    "solar": "solar",
    "gas_turbine": "gas",
    "gas_turbine_cc": "gas_turbine_cc",
}
OTHER_CARRIERS = {"cell": "battery", "peat": "Wind"}
RUN_KINDS = ["base", "base", "base", "forced", "forced", "fixed", "fixed", "Base"]
EDITIONS = {
    "full": [*CARRIERS, "peat"],
    "Full": CARRIERS,
    "part": ["wind", "a", "b", "c"],
}
EDGE_CASE_NUMBERS = [
    "",
    "n/a",
    "NaN",
    "inf",
    "1d",
    " 0.5 ",
    "+.25",
    "-1.5e1",
    "1e999",
    "7.",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    cases = [generator.case(name) for name in SCENARIOS[:-1]]
    runs = generator.runs(cases)
    # One case copies the regions and links of its latest base run, so that its fleet has buses to trade between.
    base_runs = [
        run
        for run in runs
        if run["scenario"] == cases[2]["scenario"] and run["kind"] == "base"
    ]
    latest_run = max(
        base_runs,
        key=lambda run: (len(run["regions"] or []) == 2, run["run_at"], run["run_id"]),
    )
    cases[2].update(
        regions=latest_run["regions"], interconnectors=latest_run["interconnectors"]
    )
    workbooks = generator.sheets()
    cells = [
        cell
        for path, sheets in workbooks.items()
        for name, rows in sheets.items()
        for cell in to_cell_rows(path, name, rows)
    ]
    lines = to_line_rows({**generator.factor_files(), **generator.bundle_files()})
    files = {path: make_workbook(sheets) for path, sheets in workbooks.items()}
    files["demand/torn/2030_x.xlsx"] = files["demand/b1/2030_x.xlsx"][:200]
    tables = {
        "file_lines": lines + generator.sample(lines, 200),
        "sheet_cells": cells + generator.sample(cells, 200),
        "workbooks": [
            {"path": path, "content": content} for path, content in files.items()
        ],
        "demand_profiles": generator.profiles(
            "demand_mw", [None], [-20, 0, 10, 40, 64, 100, 160]
        ),
        "capacity_factors": generator.profiles(
            "capacity_factor",
            ["onshore_wind", "solar", "tidal"],
            [-0.25, 0, 0, 0.0625, 0.125, 0.5, 1.25],
        ),
        "tech_catalog": generator.catalog(),
        "model_cases": cases,
        "model_runs": runs[:-1],
        **generator.results(runs),
    }
    dispatch_rows = [
        row
        for row in tables["hourly_dispatch"]
        if row["carrier"] in ("battery", "solar")
    ]
    levels = [
        {**row, "state_of_charge_mwh": (0, 0, 8, None, -1)[n % 5]}
        for n, row in enumerate(dispatch_rows)
        if n % 7
    ]
    return {**tables, "hourly_storage_levels": levels}


def _generate_hours(year: int, block_hours: int) -> list[datetime]:
    """Return three blocks of hourly timestamps: around 15 January, across the start of DST, and around 15 July."""
    starts = (
        datetime(year, 1, 14, 20),
        datetime(year, 3, 28 if year == 1982 else 29),
        datetime(year, 7, 14, 22),
    )
    return [
        start + timedelta(hours=offset)
        for start in starts
        for offset in range(block_hours)
    ]


class _TableGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases or [None])

    def some(self, values, min_size=1):
        return self.sample(list(values), self.randint(min_size, len(values)))

    def entries(self, key_field, keys, value_field, values):
        return self.mostly(
            [
                {key_field: key, value_field: self.mostly(self.choice(values))}
                for key in keys
            ],
            None,
            [],
        )

    def profiles(self, column, technologies, values):
        rows = []
        for zone, target_year, year, technology in product(
            ZONES, [2030, 2040], YEARS, technologies
        ):
            series_key = {
                "zone": zone,
                "target_year": target_year,
                "weather_year": year,
                "technology": technology,
            }
            for timestep in self.mostly(
                _generate_hours(year, 6), [], _generate_hours(year, 3)
            ):
                for _ in range(self.mostly(1, 0, 2, 4)):
                    metadata = {
                        "source_file": self.choice("aBø"),
                        "loaded_at": LOADED_AT
                        + timedelta(microseconds=self.randrange(2)),
                    }
                    rows.append(
                        {
                            **series_key,
                            "timestep": timestep,
                            column: self.mostly(self.choice(values), None, 0),
                            **metadata,
                        }
                    )
        return rows

    def catalog(self):
        return [
            {
                "edition": edition,
                "technology": technology,
                "year": year,
                "efficiency": self.mostly(0.5, None, 0),
                "lifetime_years": self.mostly(self.choice([20, 24.5, 25.5]), None, 0),
                "investment_meur_per_mw": self.mostly(self.choice([0.3, 1.1])),
                "variable_om": self.mostly(2.1),
                "fixed_om": self.mostly(9000),
            }
            for edition, technologies in EDITIONS.items()
            for technology in technologies
            for year in self.some([2020, 2030, 2035, 2050])
        ]

    def region(self, bus):
        zones = self.mostly(
            self.choices(ZONES, k=self.randint(1, 3)), None, [], ["nowhere", "Z1"]
        )
        return {
            "bus": bus,
            "demand_zones": zones,
            "capacity_factor_zone": self.mostly(self.choice(ZONES), None, "nowhere"),
        }

    def links(self, buses, names):
        endpoints = (
            self.sample([*buses, "far"] if len(buses) < 2 else buses, 2) for _ in names
        )
        return [
            {
                "name": name,
                "bus0": self.mostly(from_bus, None, "far", to_bus),
                "bus1": to_bus,
                "capacity_mw": self.mostly(self.choice([8, 32, 500]), None, 0, -8),
            }
            for name, (from_bus, to_bus) in zip(names, endpoints)
        ]

    def case(self, scenario):
        buses = self.sample(BUSES, self.choice([1, 2, 2, 3]))
        batteries = [
            {
                "technology": name,
                "duration_hours": self.mostly(4),
                "round_trip": self.choice([0.81, None, -1, 0]),
                "investable_periods": self.choice([None, [], [2030, 2060]]),
            }
            for name in self.some(["cell", "flow"])
        ]
        price_columns = ("gas_dkk_per_gj", "gas_dkk_per_mwh", "gas_eur_per_mwh")
        return {
            **self.region(None),
            "scenario": scenario,
            "edition": self.choice(["full", "Full", "full", "part", None, "lost"]),
            "investment_periods": self.mostly(self.choices(PERIODS, k=4), None, []),
            "climate_years": self.choice(
                [None, [], [2009], [2009, 2009], YEARS, [2009, 1999, 1982]]
            ),
            "regions": self.choice(
                [None, self.mostly([self.region(bus) for bus in buses], [])]
            ),
            "interconnectors": self.mostly(
                self.links(buses, self.some([None, None, "x", "X"], 0))
            ),
            "period_weights": self.entries(
                "period", self.some(PERIODS, 3), "weight", [5, 10]
            ),
            "discount_rate": self.choice([0.04, 0.04, 0, None, -1, -2]),
            "eurdkk": self.choice([7.5, None, 0]),
            **{
                name: self.entries("period", self.some(PERIODS, 3), "price", [30, 80])
                for name in self.some(price_columns, 0)
            },
            "voll": self.mostly(1000),
            "shedding_max_mw": self.mostly(5000),
            "capacity_limits": self.entries(
                "technology",
                self.some([*CARRIERS, "cell"], 4),
                "limit_mw",
                [48, 1064, 9000],
            ),
            "batteries": self.mostly(batteries, None, []),
        }

    def forced(self):
        return self.mostly({"asset": "x", "extra_mw": self.mostly(100, None, 0)})

    def runs(self, cases):
        runs, ids = [], self.sample(range(-3, 60), 44)
        for run_id in ids:
            kind = self.choice(RUN_KINDS) if runs else "base"
            parent = self.choice(runs) if runs else {}
            buses = (
                ["electricity"]
                if kind == "fixed"
                else self.sample(BUSES, self.choice([1, 2, 2, 2, 3, 5]))
            )
            source_bus = self.choice(parent.get("regions") or [{"bus": None}])["bus"]
            fleet = {
                "source_region": source_bus,
                "source_weather_year": self.choice([None, *YEARS]),
                "period": self.mostly(2030),
            }
            runs.append(
                {
                    "run_id": run_id,
                    "scenario": self.choice(
                        [
                            cases[0]["scenario"],
                            self.choice(SCENARIOS),
                            self.choice(SCENARIOS),
                        ]
                    ),
                    "weather_year": self.mostly(2009, 1982),
                    "kind": kind,
                    "run_at": LOADED_AT + timedelta(microseconds=self.randrange(4)),
                    "regions": self.mostly(
                        [self.region(bus) for bus in buses], None, []
                    ),
                    "interconnectors": self.mostly(
                        self.links(buses, "xXyzw"[: len(buses)]), None, []
                    ),
                    "period_weights": self.entries(
                        "period", {2030, self.choice(PERIODS)}, "weight", [0, 5, 10]
                    ),
                    "base_scenario": (
                        None if kind == "base" else self.mostly(parent["scenario"])
                    ),
                    "base_run_id": (
                        None
                        if kind == "base"
                        else self.choice(
                            [parent["run_id"]] * 3 + [None, 999, self.choice(ids)]
                        )
                    ),
                    "forced": self.forced() if kind == "forced" else None,
                    "fixed_fleet": self.mostly(fleet) if kind == "fixed" else None,
                }
            )
        runs[1]["base_run_id"], runs[2]["base_run_id"] = ids[2], ids[1]
        return runs

    def assets(self, bus):
        specs = [
            (name, carrier, year)
            for name, carrier in {**CARRIERS, **OTHER_CARRIERS}.items()
            for year in (2030, 2040)
        ]
        specs = self.mostly(self.some(specs, 8), [], [("cell", "battery", 2030)])
        specs += [
            (name, "load_shedding", 0)
            for name in self.mostly(["load_shedding"], [], ["Shed", "load_shedding"])
        ]
        return [
            {
                "asset": self.mostly(f"{bus}_", f"{bus}_", f"{bus}-")
                + (f"{name}_{year}" if year else name),
                "bus": bus,
                "carrier": carrier,
                "build_year": year,
                "lifetime": (
                    self.mostly(self.choice([10, 20, 20.5]), 0) if year else 999
                ),
                "p_nom_opt_mw": self.mostly(
                    self.choice([0, 10, 32, 64]) if year else 5000, -(2.0**-30), -8, 16
                ),
                "capital_cost": (
                    self.mostly(self.choice([20000, 87600]), 0) if year else 0
                ),
                "unit_capex_eur_per_mw": self.mostly(500000),
                "marginal_cost": (
                    self.choice([-2, 0, 10, 10, 50])
                    if year
                    else self.mostly(1000, 50, 2000)
                ),
                "max_hours": self.mostly(2, None, -1),
                "round_trip": self.mostly(0.25, None, 0),
            }
            for name, carrier, year in specs
        ]

    def results(self, runs):
        tables = {
            name: []
            for name in (
                "optimal_capacities",
                "hourly_dispatch",
                "hourly_prices",
                "hourly_flows",
            )
        }
        for run in runs:
            buses = self.mostly([], ["stray"]) + [
                region["bus"] for region in run["regions"] or [{"bus": "A"}]
            ]
            assets = [asset for bus in buses for asset in self.assets(bus)]
            dispatched_assets = [
                asset
                for asset in assets
                if not asset["build_year"] or self.random() < 0.5
            ]
            dispatched_assets.append(
                {
                    "asset": "unlisted",
                    "bus": buses[0],
                    "carrier": "gas",
                    "build_year": 2030,
                }
            )
            block_hours = (
                70 if len(buses) < 3 and self.random() < 0.3 else self.choice([1, 6, 6])
            )
            hours = [
                {"period": period, "timestep": timestep}
                for period in {2030, self.choice(PERIODS)}
                for timestep in _generate_hours(run["weather_year"], block_hours)[
                    self.mostly(0, block_hours) :
                ]
            ]
            links = [
                {
                    "link": link["name"],
                    "bus0": link["bus0"] or "far",
                    "bus1": link["bus1"],
                }
                for link in (run["interconnectors"] or [])
                + self.links(buses, ["unlisted"])
            ]
            legacy_overrides = self.mostly({}, {"unit_capex_eur_per_mw": None})
            run_tables = {
                "optimal_capacities": [
                    {**asset, **legacy_overrides} for asset in assets
                ],
                "hourly_dispatch": self.hourly(
                    hours,
                    dispatched_assets,
                    "dispatch_mw",
                    [0, 0, 2.0**-30, -4, 8, 8, 40],
                ),
                "hourly_prices": self.hourly(
                    hours,
                    [{"bus": bus} for bus in self.mostly(buses, buses[1:], ["b", "C"])],
                    "price_eur_per_mwh",
                    [-4, -0.0, 0, 10, 10, 50, 1000],
                ),
                "hourly_flows": self.hourly(
                    hours, links, "flow_bus0_to_bus1_mw", [-32, -8, 0, 4, 8]
                ),
            }
            run_metadata = {
                "run_id": run["run_id"],
                "scenario": self.mostly(run["scenario"], "mislabelled"),
                "weather_year": run["weather_year"],
            }
            for name, rows in run_tables.items():
                tables[name] += [
                    {**row, **run_metadata}
                    for row in (rows if self.random() < 0.93 else [])
                ]
        return tables

    def hourly(self, hours, entities, column, values):
        sampled_pairs = (
            pair for pair in product(hours, entities) if self.random() < 0.95
        )
        return [
            {**entity, **hour, column: self.mostly(self.choice(values), None, 0)}
            for hour, entity in sampled_pairs
        ]

    def number(self):
        return self.mostly(str(self.randrange(64) / 16), *EDGE_CASE_NUMBERS)

    def csv(self, header, field_generators):
        lines = [
            [generate_field(name) for name in header]
            for generate_field in field_generators
        ]
        ragged_lines = (
            self.mostly(line, line[:-1], line[:1], [*line, "9"], [], line, line)
            for line in lines
        )
        return "\n".join(",".join(fields) for fields in [header, *ragged_lines])

    def factor_files(self):
        def generate_field(name):
            if name == "Date":
                return self.mostly(
                    self.choice(["14.01.", "29.03."]),
                    "29.02.",
                    "31.04.",
                    "1.3.",
                    "14.01",
                    "Mean",
                )
            if name == "Hour":
                return self.mostly(
                    self.choice(["3", "22", "23"]), "25", "0", "1.5", "", " 2 "
                )
            return self.number()

        headers = [["Date", "Hour", "1982", "2009.0", "2012"], ["2009", "Hour", "Date"]]
        invalid_headers = [
            ["Date", "Hour"],
            ["Date", "Time", "2009"],
            ["Date", "Hour", "2009", "2009.0"],
            ["Date", "Hour", "2009", ""],
        ]
        files = {}
        for year, technology, zone, edition in product(
            [2030, 2040],
            ["Wind_Onshore", "SolarPV"],
            ["Z1", "New_ø+1", "N2", "N3"],
            "19",
        ):
            if zone == "New_ø+1" or self.random() < 0.6:
                header = self.choice(
                    headers if zone == "New_ø+1" else headers * 3 + invalid_headers
                )
                path = f"cf/{year}/CF_{technology}_{year}_{zone}_edition {edition}.csv"
                files[path] = "a,b\n" * 10 + self.csv(header, [generate_field] * 12)
        valid_csv = files["cf/2030/CF_SolarPV_2030_New_ø+1_edition 1.csv"]
        invalid_paths = [
            "cf/2030/CF_SolarPV_2040_S_edition 1.csv",
            "cf/2030/CF_Tidal_2030_S_edition 1.csv",
            "cf/2030/CF_SolarPV_2030_S_edition 1.CSV",
        ]
        return {
            **files,
            **dict.fromkeys(
                [*invalid_paths, "cf/2035/CF_SolarPV_2035_N4_edition .csv"], valid_csv
            ),
            "cf/2030/CF_SolarPV_2030_Short_edition 1.csv": "a",
        }

    def bundle_files(self):
        names = ["A_wind", "A_B_wind", "A_", "wind", "Å_x y"]

        def generate_field(name):
            choices = {
                "name": [*names, ""],
                "bus": ["A", "Å", ""],
                "bus0": ["A", ""],
                "carrier": ["wind", "gas", ""],
                "build_year": ["2030", "2040.0", "soon", "2030.5"],
                "period": ["2030"] * 6 + ["x", "2030.5"],
                "timestep": ["2009-03-29 02:00:00", "2009-01-01 00:00:00"] * 4
                + ["2009-02-29 00:00:00", "2009-01-01", "2009-01-01T00:00:00"],
            }
            return self.choice(choices[name]) if name in choices else self.number()

        metadata = {
            "active_model": "renamed",
            "weather_year": 1999,
            "model_regions": {"A": {"demand_zones": ["Z1"]}, "Å": {}},
            "interconnectors": [
                {"name": "x", "capacity_mw": 8},
                {"capacity_mw": None},
                {"capacity_mw": 0.5},
            ],
            "run_at": "2026-03-29T04:30:00.250000+02:00",
        }
        valid_json = json.dumps(metadata, indent=1)
        documents = [
            valid_json,
            valid_json,
            valid_json[:-2],
            f"{valid_json}\n{valid_json}",
            f"[{valid_json}]",
            "{}",
            "null",
            "{'weather_year': 1}",
            json.dumps({**metadata, "objective": "n/a", "active_model": None}),
        ]
        folders = [
            "output/a",
            "output/a/weather_1982",
            "output/a/weather_x",
            "output/a/weather_1982/old",
            "output/b ø",
            "output/c",
            "output/c/weather_2009",
        ]
        folders += [
            f"output/d/weather_{year}" for year in range(2000, 2000 + len(documents))
        ]
        files = {}
        for index, folder in enumerate(folders):
            columns = [
                "bus",
                "carrier",
                "build_year",
                "lifetime",
                "p_nom",
                "p_nom_opt",
                "capital_cost",
                "marginal_cost",
                "max_hours",
            ]
            headers = {
                "plants": ["name", *self.some(columns, 4)],
                "storage_units": [*self.some(columns, 4), "name"],
                "links": ["bus1", "name", "bus0"],
                "marginal_price": ["period", "timestep", *self.some(["A", "A_B", "Å"])],
                **{
                    name: ["timestep", *self.some(names), "period"]
                    for name in (
                        "plants_p",
                        "storage_units_p",
                        "links_p0",
                        "state_of_charge",
                    )
                },
            }
            optional_files = ["links", "links_p0", "storage_units", None]
            missing_file = (
                "plants_p"
                if folder == "output/c/weather_2009"
                else self.choice(optional_files)
            )
            files.update(
                {
                    f"{folder}/{name}.csv": self.csv(header, [generate_field] * 7)
                    for name, header in headers.items()
                    if name != missing_file
                }
            )
            if index:
                files[f"{folder}/model_metadata.json"] = documents[
                    index % len(documents)
                ]
        return files

    def sheets(self):
        def generate_demand_sheet(header):
            choices = {
                "Month": [0, 0, 2, 1, 12, 0.5],
                "Day": [14, 14, 29, 29.0, None],
                "Hour": [2, 21, 22, 24, -1, "x"],
            }
            demand_values = [8, 64.5, -4, "12", "n/a", None]
            rows = {
                8
                + n: [self.choice(choices.get(name, demand_values)) for name in header]
                for n in range(16)
            }
            return {0: ["Demand"], 7: header, **rows, 30: ["Peak"]}

        def generate_catalog_sheet():
            years = [
                None,
                *self.choices(
                    [2030, "2030.0", 2050, 2050, 2020, 2040, "Note", 30], k=5
                ),
            ]
            estimate_types = [
                None,
                *self.choices(["ctrl", " Ctrl ", "CTRL", "lower"], k=5),
            ]
            metric_rows = (7, 8, 12, 15, 22, 23, 27, 30, 31)
            metrics = {
                row: [
                    "label",
                    *self.choices([0.3, 1.1, 25, None, "tbd"], [20, 20, 20, 8, 1], k=5),
                ]
                for row in metric_rows
            }
            return {1: years, 2: self.mostly(estimate_types, ["none"]), **metrics}

        headers = [
            ["Date", "Month", "Day", "Hour", 1982, "2009.0", 2012],
            [2009, None, "Hour", "Day", "Month", "Date"],
        ]
        invalid_headers = [
            ["Date", "Month", "Day", "Hr", 2009],
            ["Date", "Month", "Day", "Hour", 2009, 2009.0],
            ["Date", "Month", "Day", "Hour"],
        ]
        workbooks = {}
        for path in (
            "demand/b1/2030_x.xlsx",
            "demand/b2/2030_.xlsx",
            "demand/b1/2040_ø y.xlsx",
            "demand/2030_x.xlsx",
            "demand/b1/x.xlsx",
        ):
            workbooks[path] = {
                zone: generate_demand_sheet(self.choice(headers * 3 + invalid_headers))
                for zone in self.some(["Z1", "z1", "N2", "N5"], 2)
            }
            workbooks[path].update(
                {
                    "New_ø+1": generate_demand_sheet(headers[0]),
                    "Read me": {0: ["a <note> & more"]},
                }
            )
        for path in (
            "catalog/b1/x.xlsx",
            "catalog/b2/x.xlsx",
            "catalog/b3/y.xlsx",
            "Catalog/b1/x.xlsx",
        ):
            workbooks[path] = {
                name: generate_catalog_sheet() for name in [*CARRIERS, "Wind"]
            }
        return workbooks
