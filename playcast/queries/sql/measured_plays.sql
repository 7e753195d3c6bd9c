-- uses: plays_enriched
-- Temperatures in millionths of a degree, so that their means round in integer arithmetic.
SELECT *, round(temperature_f * 1e6)::HUGEINT AS micro_f FROM plays_enriched
