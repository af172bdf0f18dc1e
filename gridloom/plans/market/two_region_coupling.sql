-- uses: coupled_variants
SELECT * EXCLUDE (link_pct, extra_mw, link_mw) FROM coupled_variants WHERE link_pct = 100 AND extra_mw = 0
