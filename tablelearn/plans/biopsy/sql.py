"""What cleaning the biopsies returns, stated in DuckDB's SQL. The tests compare the two."""

CLEAN_BIOPSIES = r"""
WITH complete AS MATERIALIZED (
    SELECT * FROM biopsies
    WHERE COLUMNS(*) IS NOT NULL AND regexp_full_match(bare_nuclei, ' *[+-]?\d+(\.\d+)? *'))
SELECT sample_code, COLUMNS(* EXCLUDE (sample_code))::DOUBLE FROM complete
"""
