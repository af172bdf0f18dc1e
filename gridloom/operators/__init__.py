"""DataFrame transformations used to build the jobs in `gridloom.plans`.

ingest    wide_profiles, catalog_sheets, solver_bundles, bundle_metadata
prepare   cases, profiles, weather, costs, networks, fixed_fleets, forced, islands, quality
market    market, coupling, meshed, adequacy, sizing, expansion (runs grid_arrays and least_cost on executors)
report    balance, reports, curves, weeks, assets, audits, documents
compare   runs, welfare, comparisons, ensembles
predict   predictors, learning
shared    skew, stacking
"""
