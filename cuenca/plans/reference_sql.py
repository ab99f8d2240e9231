"""Reference SQL (DuckDB dialect) stating what some jobs return.

The raw tables are registered as views under their own names. Each statement is
written independently of the Spark plans, as plain SQL over the raw rows, and the
test suite compares the jobs with it. Means of fractions are taken in order of time:
in any other order their last digit can vary from run to run.
"""

# clean readings: rule-breaking rows dropped, newest passing version per reading_id
CLEAN_READINGS_CTE = """
clean_readings AS (
  SELECT reading_id, account_id, neighborhood_id, reading_date,
         CAST(year(reading_date) AS INTEGER) AS year,
         CAST((month(reading_date) + 1) // 2 AS INTEGER) AS bimester,
         CAST(year(reading_date) * 6 + (month(reading_date) + 1) // 2 - 1 AS INTEGER) AS period,
         use_type, volume_l, loaded_at
  FROM (
    SELECT r.* REPLACE (lower(trim(use_type)) AS use_type),
           row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at DESC) AS rn
    FROM readings r
    WHERE (volume_l IS NULL OR volume_l >= 0)
      AND lower(trim(use_type)) IN ('residential', 'non_residential', 'mixed')
  ) WHERE rn = 1
)"""

# clean census blocks: one per block_id, internally consistent counts only
CLEAN_HOUSING_CTE = """
clean_housing AS (
  SELECT DISTINCT * FROM housing
  WHERE NOT coalesce(dwellings < 0 OR rationed < 0 OR with_cistern < 0 OR with_roof_tank < 0 OR rationed_no_storage < 0, false)
    AND NOT coalesce(rationed > dwellings, false)
    AND NOT coalesce(with_cistern > dwellings, false)
    AND NOT coalesce(with_roof_tank > dwellings, false)
    AND NOT coalesce(rationed_no_storage > rationed, false)
)"""

# clean drought: latest published row per municipality and month
CLEAN_DROUGHT_CTE = """
clean_drought AS (
  SELECT municipality_id, observed_on, CAST(year(observed_on) * 12 + month(observed_on) - 1 AS INTEGER) AS month_index,
         level, published_at
  FROM (SELECT *, row_number() OVER (PARTITION BY municipality_id, observed_on ORDER BY published_at DESC) AS rn FROM drought)
  WHERE rn = 1
)"""

RESIDENTIAL_AVG_CTE = """
res_bim AS (
  SELECT neighborhood_id, year, bimester, sum(volume_l) AS litres
  FROM clean_readings
  WHERE use_type = 'residential' AND volume_l IS NOT NULL AND neighborhood_id IS NOT NULL
  GROUP BY ALL
),
res_avg AS (
  SELECT neighborhood_id, CAST(sum(litres) AS DOUBLE) / (1000 * count(*)) AS avg_m3, count(*) AS bimesters
  FROM res_bim GROUP BY neighborhood_id
)"""

CONSUMPTION_BY_BIMESTER_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT neighborhood_id, year, bimester, period,
       CAST(sum(volume_l) AS DOUBLE) / 1000 AS total_m3,
       CAST(sum(volume_l) FILTER (WHERE use_type = 'residential') AS DOUBLE) / 1000 AS residential_m3,
       CAST(sum(volume_l) FILTER (WHERE use_type = 'non_residential') AS DOUBLE) / 1000 AS non_residential_m3,
       CAST(sum(volume_l) FILTER (WHERE use_type = 'mixed') AS DOUBLE) / 1000 AS mixed_m3,
       count(volume_l) AS readings
FROM clean_readings WHERE neighborhood_id IS NOT NULL
GROUP BY neighborhood_id, year, bimester, period
"""

AVG_BIMONTHLY_RESIDENTIAL_SQL = f"""
WITH {CLEAN_READINGS_CTE}, {RESIDENTIAL_AVG_CTE}
SELECT neighborhood_id, avg_m3, bimesters FROM res_avg
"""

AVAILABILITY_BY_NEIGHBORHOOD_SQL = f"""
WITH {CLEAN_HOUSING_CTE}
SELECT neighborhood_id, sum(dwellings) AS dwellings,
  1 - CAST(sum(rationed) FILTER (WHERE rationed IS NOT NULL AND dwellings IS NOT NULL) AS DOUBLE)
      / nullif(sum(dwellings) FILTER (WHERE rationed IS NOT NULL AND dwellings IS NOT NULL), 0) AS availability,
  CAST(sum(with_cistern) FILTER (WHERE with_cistern IS NOT NULL AND dwellings IS NOT NULL) AS DOUBLE)
      / nullif(sum(dwellings) FILTER (WHERE with_cistern IS NOT NULL AND dwellings IS NOT NULL), 0) AS cistern_share,
  CAST(sum(with_roof_tank) FILTER (WHERE with_roof_tank IS NOT NULL AND dwellings IS NOT NULL) AS DOUBLE)
      / nullif(sum(dwellings) FILTER (WHERE with_roof_tank IS NOT NULL AND dwellings IS NOT NULL), 0) AS roof_tank_share,
  CAST(sum(rationed_no_storage) FILTER (WHERE rationed_no_storage IS NOT NULL AND dwellings IS NOT NULL) AS DOUBLE)
      / nullif(sum(dwellings) FILTER (WHERE rationed_no_storage IS NOT NULL AND dwellings IS NOT NULL), 0) AS rationed_no_storage_share
FROM clean_housing WHERE neighborhood_id IS NOT NULL
GROUP BY neighborhood_id
"""

DROUGHT_EXTENT_SQL = f"""
WITH {CLEAN_DROUGHT_CTE},
counted AS (
  SELECT observed_on, level, count(*) AS municipalities
  FROM clean_drought WHERE level IS NOT NULL AND municipality_id IN (SELECT municipality_id FROM municipalities)
  GROUP BY observed_on, level
)
SELECT observed_on, level, municipalities,
       municipalities / sum(municipalities) OVER (PARTITION BY observed_on) AS share
FROM counted
"""

CONSUMPTION_ROLLUP_SQL = f"""
WITH {CLEAN_READINGS_CTE},
located AS (
  SELECT c.*, n.municipality_id FROM clean_readings c JOIN neighborhoods n USING (neighborhood_id)
)
SELECT year, 'neighborhood' AS level, municipality_id, neighborhood_id, CAST(sum(volume_l) AS DOUBLE) / 1000 AS total_m3
FROM located GROUP BY year, municipality_id, neighborhood_id
UNION ALL
SELECT year, 'municipality', municipality_id, NULL, CAST(sum(volume_l) AS DOUBLE) / 1000 FROM located GROUP BY year, municipality_id
UNION ALL
SELECT year, 'city', NULL, NULL, CAST(sum(volume_l) AS DOUBLE) / 1000 FROM located GROUP BY year
"""

COVERAGE_GAPS_SQL = """
WITH r AS (SELECT neighborhood_id, count(*) AS n FROM readings WHERE neighborhood_id IS NOT NULL GROUP BY 1),
     h AS (SELECT neighborhood_id, count(*) AS n FROM housing WHERE neighborhood_id IS NOT NULL GROUP BY 1)
SELECT 'no_readings' AS kind, neighborhood_id, CAST(0 AS BIGINT) AS rows FROM neighborhoods WHERE neighborhood_id NOT IN (SELECT neighborhood_id FROM r)
UNION ALL
SELECT 'no_housing', neighborhood_id, 0 FROM neighborhoods WHERE neighborhood_id NOT IN (SELECT neighborhood_id FROM h)
UNION ALL
SELECT 'unknown_in_readings', neighborhood_id, n FROM r WHERE neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods)
UNION ALL
SELECT 'unknown_in_housing', neighborhood_id, n FROM h WHERE neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods)
"""

READINGS_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
flagged AS (
  SELECT *, CASE WHEN volume_l < 0 THEN 'negative_volume'
                 WHEN lower(trim(use_type)) IN ('residential', 'non_residential', 'mixed') IS NOT TRUE THEN 'unknown_use_type' END AS rule
  FROM d
),
latest AS (SELECT reading_id, max(loaded_at) AS last_ok FROM flagged WHERE rule IS NULL GROUP BY reading_id)
SELECT f.reading_id, account_id, neighborhood_id, colonia, alcaldia, reading_date, use_type, volume_l, loaded_at,
       coalesce(rule, 'superseded') AS reason
FROM flagged f LEFT JOIN latest l USING (reading_id)
WHERE rule IS NOT NULL OR loaded_at < l.last_ok
"""

INGEST_READINGS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT * FROM clean_readings
"""

INGEST_DROUGHT_SQL = f"""
WITH {CLEAN_DROUGHT_CTE}
SELECT * FROM clean_drought
"""

INGEST_HOUSING_SQL = f"""
WITH {CLEAN_HOUSING_CTE}
SELECT * FROM clean_housing
"""

COMPARE_TO_PEERS_SQL = f"""
WITH {CLEAN_READINGS_CTE}, {RESIDENTIAL_AVG_CTE},
v AS (SELECT n.neighborhood_id, n.municipality_id, a.avg_m3 AS value FROM neighborhoods n LEFT JOIN res_avg a USING (neighborhood_id)),
k AS (
  SELECT *, CAST(rank() OVER (PARTITION BY municipality_id ORDER BY value DESC) AS INTEGER) AS rnk,
         count(*) OVER (PARTITION BY municipality_id) AS n, avg(value) OVER (PARTITION BY municipality_id) AS mean
  FROM v WHERE value IS NOT NULL
)
SELECT v.neighborhood_id, v.municipality_id, v.value, k.rnk AS rank,
       CASE WHEN k.n > 1 THEN (k.rnk - 1) / (k.n - 1) WHEN k.n = 1 THEN 0.0 END AS pct_rank,
       v.value - k.mean AS gap_to_mean
FROM v LEFT JOIN k USING (neighborhood_id)
"""

TOP_NEIGHBORHOODS_SQL = f"""
WITH {CLEAN_READINGS_CTE}, {RESIDENTIAL_AVG_CTE},
v AS (SELECT n.municipality_id, n.neighborhood_id, a.avg_m3 AS value FROM neighborhoods n JOIN res_avg a USING (neighborhood_id)),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY municipality_id ORDER BY value DESC, neighborhood_id) AS INTEGER) AS position FROM v)
SELECT municipality_id, position, neighborhood_id, value FROM p WHERE position <= 5
"""

REPORT_DAILY_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reports)
SELECT CAST(reported_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN lower(trim(category)) IN ('leak', 'no_supply', 'low_pressure', 'quality', 'other') THEN lower(trim(category)) ELSE 'unknown' END AS category,
       count(*) AS reports
FROM r GROUP BY ALL
"""

LATE_READINGS_BY_BIMESTER_SQL = """
WITH d AS (SELECT DISTINCT reading_id, loaded_at, reading_date FROM readings)
SELECT CAST(year(reading_date) AS INTEGER) AS year, CAST((month(reading_date) + 1) // 2 AS INTEGER) AS bimester,
       count(*) AS rows,
       count(*) FILTER (WHERE (loaded_at AT TIME ZONE 'UTC') > CAST(reading_date AS TIMESTAMP) + INTERVAL 60 DAY) AS late,
       count(*) FILTER (WHERE (loaded_at AT TIME ZONE 'UTC') > CAST(reading_date AS TIMESTAMP) + INTERVAL 60 DAY) / count(*) AS late_share
FROM d GROUP BY ALL
"""

READING_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, loaded_at, volume_l FROM readings)
SELECT reading_id, count(*) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_min_null(volume_l, loaded_at) AS first_volume_l, arg_max_null(volume_l, loaded_at) AS last_volume_l
FROM d GROUP BY reading_id HAVING count(*) >= 2
"""

ACTIVE_ACCOUNTS_BY_BIMESTER_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT neighborhood_id, period, count(DISTINCT account_id) AS accounts
FROM clean_readings WHERE neighborhood_id IS NOT NULL GROUP BY ALL
"""

TOP_CONSUMING_ACCOUNTS_SQL = f"""
WITH {CLEAN_READINGS_CTE},
t AS (SELECT neighborhood_id, account_id, sum(volume_l) AS total_l FROM clean_readings
      WHERE neighborhood_id IS NOT NULL AND volume_l IS NOT NULL GROUP BY ALL),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY neighborhood_id ORDER BY total_l DESC, account_id) AS INTEGER) AS position FROM t)
SELECT neighborhood_id, position, account_id, CAST(total_l AS BIGINT) AS total_l FROM p WHERE position <= 3
"""

ACCOUNT_OUTLIERS_SQL = f"""
WITH {CLEAN_READINGS_CTE},
ranked AS (
  SELECT account_id, volume_l,
         row_number() OVER (PARTITION BY account_id ORDER BY volume_l) AS pos,
         count(*) OVER (PARTITION BY account_id) AS n
  FROM clean_readings WHERE volume_l IS NOT NULL
),
med AS (SELECT account_id, min(volume_l) AS median_l FROM ranked WHERE 2 * pos >= n GROUP BY account_id)
SELECT reading_id, account_id, neighborhood_id, reading_date, volume_l, median_l, volume_l / median_l AS ratio
FROM clean_readings JOIN med USING (account_id)
WHERE median_l > 0 AND volume_l > 10 * median_l
"""

READING_GAPS_BY_ACCOUNT_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT account_id, min(period) AS first_period, max(period) AS last_period, count(DISTINCT period) AS periods_read,
       CAST(max(period) - min(period) + 1 - count(DISTINCT period) AS BIGINT) AS missing
FROM clean_readings GROUP BY account_id
"""

ADD_BIMESTER_SQL = """
SELECT DISTINCT reading_date, CAST(year(reading_date) AS INTEGER) AS year,
       CAST((month(reading_date) + 1) // 2 AS INTEGER) AS bimester,
       CAST(year(reading_date) * 6 + (month(reading_date) + 1) // 2 - 1 AS INTEGER) AS period,
       make_date(year(reading_date), ((month(reading_date) + 1) // 2) * 2 - 1, 1) AS bimester_start
FROM readings
"""

SLICE_READINGS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT reading_id, account_id, neighborhood_id, reading_date, use_type, volume_l FROM clean_readings
WHERE reading_date >= DATE '2023-01-01' AND reading_date < DATE '2023-07-01' AND use_type IN ('residential')
"""

CONSUMPTION_CHANGE_SQL = f"""
WITH {CLEAN_READINGS_CTE},
s AS (SELECT neighborhood_id, period, CAST(sum(volume_l) AS DOUBLE) / 1000 AS total_m3 FROM clean_readings
      WHERE neighborhood_id IS NOT NULL GROUP BY neighborhood_id, period)
SELECT a.neighborhood_id, a.period, a.total_m3, a.total_m3 - p.total_m3 AS prev_change, a.total_m3 - y.total_m3 AS yoy_change,
       (SELECT avg(w.total_m3 ORDER BY w.period) FROM s w WHERE w.neighborhood_id = a.neighborhood_id AND w.period BETWEEN a.period - 5 AND a.period) AS moving_avg_6
FROM s a
LEFT JOIN s p ON p.neighborhood_id = a.neighborhood_id AND p.period = a.period - 1
LEFT JOIN s y ON y.neighborhood_id = a.neighborhood_id AND y.period = a.period - 6
"""

SEASONAL_PROFILE_SQL = f"""
WITH {CLEAN_READINGS_CTE}, {RESIDENTIAL_AVG_CTE}
SELECT neighborhood_id, bimester, count(*) AS years, CAST(sum(litres) AS DOUBLE) / (count(*) * 1000) AS avg_m3
FROM res_bim GROUP BY neighborhood_id, bimester
"""

CONSUMPTION_ANOMALIES_SQL = f"""
WITH {CLEAN_READINGS_CTE}, {RESIDENTIAL_AVG_CTE},
p AS (SELECT neighborhood_id, bimester, count(*) AS n, sum(litres) AS total FROM res_bim GROUP BY ALL)
SELECT neighborhood_id, year, bimester, CAST(litres AS DOUBLE) / 1000 AS total_m3,
       CAST(total AS DOUBLE) / (n * 1000) AS profile_m3, CAST(litres * n AS DOUBLE) / total AS ratio
FROM res_bim JOIN p USING (neighborhood_id, bimester) WHERE litres * n > 2 * total OR 2 * litres * n < total
"""

OUTLOOK_BACKTEST_SQL = f"""
WITH {CLEAN_READINGS_CTE},
s AS (SELECT neighborhood_id, period, CAST(sum(volume_l) AS DOUBLE) / 1000 AS y FROM clean_readings
      WHERE neighborhood_id IS NOT NULL AND volume_l IS NOT NULL GROUP BY ALL),
o AS (SELECT a.neighborhood_id, a.period, a.y, b.y AS later, avg(p.y) + regr_slope(p.y, p.period) * (a.period + 6 - avg(p.period)) AS forecast
      FROM s a JOIN s b ON b.neighborhood_id = a.neighborhood_id AND b.period = a.period + 6
      JOIN s p ON p.neighborhood_id = a.neighborhood_id AND p.period <= a.period
      GROUP BY a.neighborhood_id, a.period, a.y, b.y HAVING count(*) >= 3)
SELECT neighborhood_id, count(*) AS forecasts, avg(abs(later - greatest(forecast, 0)) ORDER BY period) AS mae_m3,
       avg(abs(later - y) ORDER BY period) AS naive_mae_m3
FROM o GROUP BY neighborhood_id
"""

YEARLY_MUNICIPALITY_TREND_SQL = f"""
WITH {CLEAN_READINGS_CTE},
t AS (SELECT n.municipality_id, c.year, sum(c.volume_l) AS litres
      FROM clean_readings c JOIN neighborhoods n USING (neighborhood_id) WHERE c.volume_l IS NOT NULL GROUP BY ALL)
SELECT a.municipality_id, a.year, CAST(a.litres AS DOUBLE) / 1000 AS total_m3,
       CAST(a.litres - p.litres AS DOUBLE) / nullif(p.litres, 0) AS change
FROM t a LEFT JOIN t p ON p.municipality_id = a.municipality_id AND p.year = a.year - 1
"""

DROUGHT_SPELLS_SQL = f"""
WITH {CLEAN_DROUGHT_CTE},
hot AS (SELECT *, month_index - row_number() OVER (PARTITION BY municipality_id ORDER BY month_index) AS grp
        FROM clean_drought WHERE level >= 3)
SELECT municipality_id, min(observed_on) AS start_on, max(observed_on) AS end_on, CAST(count(*) AS INTEGER) AS months,
       CAST(max(level) AS INTEGER) AS peak
FROM hot GROUP BY municipality_id, grp
"""

DROUGHT_TRANSITIONS_SQL = f"""
WITH {CLEAN_DROUGHT_CTE},
o AS (SELECT * FROM clean_drought WHERE level IS NOT NULL),
t AS (SELECT a.level AS from_level, b.level AS to_level, count(*) AS transitions
      FROM o a JOIN o b ON a.municipality_id = b.municipality_id AND b.month_index = a.month_index + 1 GROUP BY ALL)
SELECT from_level, to_level, transitions, transitions / sum(transitions) OVER (PARTITION BY from_level) AS share FROM t
"""

DROUGHT_EXPOSURE_SQL = f"""
WITH {CLEAN_DROUGHT_CTE},
m AS (SELECT municipality_id, count(*) AS months_observed, count(*) FILTER (WHERE level >= 3) AS months_severe
      FROM clean_drought WHERE level IS NOT NULL GROUP BY municipality_id)
SELECT n.neighborhood_id, n.municipality_id, coalesce(months_observed, 0) AS months_observed,
       coalesce(months_severe, 0) AS months_severe, months_severe / nullif(months_observed, 0) AS severe_share
FROM neighborhoods n LEFT JOIN m USING (municipality_id)
"""

DROUGHT_AS_OF_READINGS_SQL = f"""
WITH {CLEAN_READINGS_CTE}, {CLEAN_DROUGHT_CTE},
r AS (SELECT c.reading_id, c.reading_date, n.municipality_id FROM clean_readings c LEFT JOIN neighborhoods n USING (neighborhood_id)),
m AS (
  SELECT r.reading_id, max(d.observed_on) AS obs
  FROM r JOIN clean_drought d ON d.municipality_id = r.municipality_id AND d.observed_on <= r.reading_date AND d.level IS NOT NULL
  GROUP BY r.reading_id
)
SELECT r.reading_id, r.reading_date, r.municipality_id,
       CASE WHEN r.reading_date - m.obs <= 45 THEN m.obs END AS drought_observed_on,
       CASE WHEN r.reading_date - m.obs <= 45 THEN d.level END AS drought_level
FROM r LEFT JOIN m USING (reading_id)
LEFT JOIN clean_drought d ON d.municipality_id = r.municipality_id AND d.observed_on = m.obs
"""

CONSUMPTION_PER_DWELLING_SQL = f"""
WITH {CLEAN_READINGS_CTE}, {RESIDENTIAL_AVG_CTE}, {CLEAN_HOUSING_CTE},
dw AS (SELECT neighborhood_id, sum(dwellings) AS dwellings FROM clean_housing WHERE neighborhood_id IS NOT NULL GROUP BY 1)
SELECT a.neighborhood_id, a.avg_m3, dw.dwellings, a.avg_m3 / nullif(dw.dwellings, 0) AS m3_per_dwelling
FROM res_avg a LEFT JOIN dw USING (neighborhood_id)
"""

REPORT_HOTSPOT_CELLS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reports WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT CAST(year(reported_at AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(floor(x / 500) AS BIGINT) AS cell_x,
       CAST(floor(y / 500) AS BIGINT) AS cell_y, CAST(floor(x / 500) * 500 AS DOUBLE) AS xmin,
       CAST(floor(y / 500) * 500 AS DOUBLE) AS ymin, count(*) AS reports,
       count(*) FILTER (WHERE lower(trim(category)) = 'no_supply') AS no_supply
FROM r GROUP BY ALL
"""

OPEN_REPORT_BACKLOG_SQL = """
WITH r AS (
  SELECT DISTINCT report_id, status, reported_at, closed_at,
         CAST(reported_at AT TIME ZONE 'UTC' AS DATE) AS filed_on,
         CAST(closed_at AT TIME ZONE 'UTC' AS DATE) AS closed_on
  FROM reports WHERE status <> 'cancelled'
),
days AS (SELECT CAST(unnest(generate_series(min(filed_on), max(filed_on), INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT d.day,
  (SELECT count(*) FROM r WHERE filed_on = d.day) AS filed,
  (SELECT count(*) FROM r WHERE status = 'closed' AND closed_on = d.day) AS closed,
  (SELECT count(*) FROM r WHERE filed_on <= d.day AND (status = 'open'
      OR (status = 'closed' AND closed_at >= reported_at AND closed_on > d.day))) AS open_at_end
FROM days d
"""

NORMALIZE_NAMES_SQL = """
SELECT neighborhood_id, name,
       nullif(trim(regexp_replace(strip_accents(lower(name)), '[^a-z0-9]+', ' ', 'g')), '') AS name_key
FROM neighborhoods
"""

HOMONYM_NEIGHBORHOODS_SQL = """
WITH k AS (SELECT neighborhood_id, municipality_id,
                  nullif(trim(regexp_replace(strip_accents(lower(name)), '[^a-z0-9]+', ' ', 'g')), '') AS name_key
           FROM neighborhoods)
SELECT name_key, count(*) AS neighborhoods, count(DISTINCT municipality_id) AS municipalities,
       list_sort(list(neighborhood_id)) AS neighborhood_ids
FROM k WHERE name_key IS NOT NULL GROUP BY name_key HAVING count(*) >= 2
"""

FEATURES_IN_VIEWPORT_SQL = """
WITH b AS (
  SELECT neighborhood_id, name,
         list_min(list_transform(flatten(flatten(geom)), lambda v: v.x)) AS xmin,
         list_min(list_transform(flatten(flatten(geom)), lambda v: v.y)) AS ymin,
         list_max(list_transform(flatten(flatten(geom)), lambda v: v.x)) AS xmax,
         list_max(list_transform(flatten(flatten(geom)), lambda v: v.y)) AS ymax
  FROM neighborhoods WHERE geom IS NOT NULL
)
SELECT * FROM b WHERE xmin < 496000 AND xmax > 490000 AND ymin < 2141000 AND ymax > 2135000
"""

REFERENCE_SQL: dict[str, str] = {
    "consumption_by_bimester": CONSUMPTION_BY_BIMESTER_SQL,
    "avg_bimonthly_residential": AVG_BIMONTHLY_RESIDENTIAL_SQL,
    "availability_by_neighborhood": AVAILABILITY_BY_NEIGHBORHOOD_SQL,
    "drought_extent": DROUGHT_EXTENT_SQL,
    "consumption_rollup": CONSUMPTION_ROLLUP_SQL,
    "coverage_gaps": COVERAGE_GAPS_SQL,
    "readings_quarantine": READINGS_QUARANTINE_SQL,
    "ingest_readings": INGEST_READINGS_SQL,
    "ingest_drought": INGEST_DROUGHT_SQL,
    "ingest_housing": INGEST_HOUSING_SQL,
    "compare_to_peers": COMPARE_TO_PEERS_SQL,
    "top_neighborhoods": TOP_NEIGHBORHOODS_SQL,
    "report_daily_counts": REPORT_DAILY_COUNTS_SQL,
    "late_readings_by_bimester": LATE_READINGS_BY_BIMESTER_SQL,
    "reading_corrections": READING_CORRECTIONS_SQL,
    "active_accounts_by_bimester": ACTIVE_ACCOUNTS_BY_BIMESTER_SQL,
    "top_consuming_accounts": TOP_CONSUMING_ACCOUNTS_SQL,
    "account_outliers": ACCOUNT_OUTLIERS_SQL,
    "reading_gaps_by_account": READING_GAPS_BY_ACCOUNT_SQL,
    "add_bimester": ADD_BIMESTER_SQL,
    "slice_readings": SLICE_READINGS_SQL,
    "consumption_change": CONSUMPTION_CHANGE_SQL,
    "seasonal_profile": SEASONAL_PROFILE_SQL,
    "consumption_anomalies_by_bimester": CONSUMPTION_ANOMALIES_SQL,
    "outlook_backtest": OUTLOOK_BACKTEST_SQL,
    "yearly_municipality_trend": YEARLY_MUNICIPALITY_TREND_SQL,
    "drought_spells": DROUGHT_SPELLS_SQL,
    "drought_transitions": DROUGHT_TRANSITIONS_SQL,
    "drought_exposure": DROUGHT_EXPOSURE_SQL,
    "drought_as_of_readings": DROUGHT_AS_OF_READINGS_SQL,
    "consumption_per_dwelling": CONSUMPTION_PER_DWELLING_SQL,
    "report_hotspot_cells": REPORT_HOTSPOT_CELLS_SQL,
    "open_report_backlog": OPEN_REPORT_BACKLOG_SQL,
    "normalize_names": NORMALIZE_NAMES_SQL,
    "homonym_neighborhoods": HOMONYM_NEIGHBORHOODS_SQL,
    "features_in_viewport": FEATURES_IN_VIEWPORT_SQL,
}
