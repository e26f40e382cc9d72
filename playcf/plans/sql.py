"""Reference SQL (DuckDB dialect) stating what the jobs compute, for testing them.

Each constant is one self-contained query, named for what it computes, over
views named after the source tables (``play_log``, ``user_prefs``,
``item_links``, ``user_recs``, ``rec_updates``, ``llr_counts``).  They are
written for clarity, not speed, and the tests compare the Spark jobs with them
on small tables.

Spark's ``bround`` rounds a double's shortest decimal form half-even;
``bround_sql`` reproduces that in DuckDB by rounding the decimal rendering of
the value.
"""

from __future__ import annotations

import datetime as _dt


def bround_sql(x: str, places: int = 4) -> str:
    scale = 10**places
    y = f"(CAST(CAST(abs({x}) AS VARCHAR) AS DECIMAL(38,20)) * {scale})"
    rounded = f"(CASE WHEN {y} % 2 = 0.5 THEN floor({y}) ELSE round({y}) END)"
    return f"(sign({x}) * CAST({rounded} AS DOUBLE) / {scale})"


USAGE_ROWS = """
SELECT onlyid AS userid, packagename AS itemid, playtime_sum AS playtime, open_number AS opens,
       CASE WHEN regexp_full_match(ymd, '[0-9]{8}')
            THEN CAST(try_strptime(ymd, '%Y%m%d') AS DATE) END AS day
FROM play_log
"""


def window_rows_sql(since: str, until: str | None = None, base: str = USAGE_ROWS) -> str:
    upper = f" AND day < DATE '{until}'" if until else ""
    return (
        f"SELECT * FROM ({base}) WHERE day >= DATE '{since}'{upper} "
        "AND playtime > 60 AND playtime < 3600"
    )


def _shares(rows: str) -> str:
    """CTE bodies ``item_tot, user_tot, shares`` over a CTE named ``rows``."""
    return f"""
item_tot AS (
  SELECT userid, itemid, CAST(sum(playtime) AS BIGINT) AS playtime, CAST(sum(opens) AS BIGINT) AS opens
  FROM {rows} GROUP BY userid, itemid),
user_tot AS (
  SELECT userid, CAST(sum(playtime) AS BIGINT) AS playtime_total, CAST(sum(opens) AS BIGINT) AS opens_total
  FROM {rows} GROUP BY userid),
shares AS (
  SELECT i.userid, i.itemid, i.playtime, i.opens, u.playtime_total, u.opens_total,
         {bround_sql("CAST(i.playtime AS DOUBLE) / NULLIF(u.playtime_total, 0)")} AS playtime_share,
         {bround_sql("CAST(i.opens AS DOUBLE) / NULLIF(u.opens_total, 0)")} AS open_share
  FROM item_tot i JOIN user_tot u ON i.userid = u.userid
  WHERE i.itemid IS NOT NULL)"""


def open_share_prefs_sql(name: str, since: str, until: str | None = None, base: str = USAGE_ROWS) -> str:
    """CTEs ending in ``{name}``: open-share-squared preferences of a window."""
    rows = f"{name}_rows"
    body = _shares(rows).replace("item_tot", f"{name}_it").replace("user_tot", f"{name}_ut")
    body = body.replace("shares AS (", f"{name}_sh AS (")
    return f"""{rows} AS ({window_rows_sql(since, until, base)}),{body},
{name} AS (SELECT userid, itemid, open_share * open_share AS pref FROM {name}_sh WHERE open_share IS NOT NULL)"""


CURRENT_PREFS = """
current_prefs AS (
  SELECT userid, itemid, pref FROM (
    SELECT userid, itemid, pref,
           row_number() OVER (PARTITION BY userid, itemid ORDER BY updated_at DESC, pref DESC) AS rk
    FROM user_prefs WHERE userid IS NOT NULL AND itemid IS NOT NULL AND pref IS NOT NULL)
  WHERE rk = 1)"""

CLEAN_LINKS = """
clean_links AS (
  SELECT itemid1, itemid2, max("similar") AS "similar" FROM item_links
  WHERE "similar" IS NOT NULL AND itemid1 <> itemid2 GROUP BY itemid1, itemid2)"""


def cooccurrence_sql(prefs: str, out: str) -> str:
    return f"""
{out}_n AS (SELECT itemid, count(*) AS n FROM {prefs} GROUP BY itemid),
{out}_k AS (
  SELECT a.itemid AS itemid1, b.itemid AS itemid2, count(*) AS k
  FROM {prefs} a JOIN {prefs} b ON a.userid = b.userid AND a.itemid <> b.itemid
  GROUP BY a.itemid, b.itemid),
{out} AS (
  SELECT p.itemid1, p.itemid2,
         p.k / sqrt(CAST(n1.n AS DOUBLE) * CAST(n2.n AS DOUBLE)) AS "similar"
  FROM {out}_k p JOIN {out}_n n1 ON n1.itemid = p.itemid1 JOIN {out}_n n2 ON n2.itemid = p.itemid2)"""


def top_neighbours_sql(sims: str, out: str, k: int = 8) -> str:
    return f"""
{out} AS (
  SELECT itemid1, itemid2, "similar", CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid1 ORDER BY "similar" DESC, itemid2) AS rk FROM {sims})
  WHERE rk <= {k})"""


def rounded_scores_sql(prefs: str, links: str, out: str) -> str:
    return f"""
{out} AS (
  SELECT p.userid, l.itemid2 AS itemid,
         CAST(sum(CAST({bround_sql("p.pref * l.similar")} AS DECIMAL(24,4))) AS DOUBLE) AS pref
  FROM {prefs} p JOIN {links} l ON p.itemid = l.itemid1
  GROUP BY p.userid, l.itemid2)"""


def exact_scores_sql(prefs: str, links: str, out: str) -> str:
    return f"""
{out} AS (
  SELECT p.userid, l.itemid2 AS itemid, sum(p.pref * l."similar") AS pref
  FROM {prefs} p JOIN {links} l ON p.itemid = l.itemid1
  GROUP BY p.userid, l.itemid2)"""


def top_half_sql(scores: str, out: str) -> str:
    return f"""
{out} AS (
  SELECT userid, itemid, pref FROM (
    SELECT *, count(*) OVER (PARTITION BY userid) AS c,
           row_number() OVER (PARTITION BY userid ORDER BY pref DESC, itemid) AS rk
    FROM {scores})
  WHERE rk <= floor(c * 0.5))"""


def top_n_sql(scores: str, out: str, n: int) -> str:
    return f"""
{out} AS (
  SELECT userid, itemid, pref FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY round(pref, 9) DESC, itemid) AS rk FROM {scores})
  WHERE rk <= {n})"""


def stamped_sql(recs: str, ts: int) -> str:
    return (
        f"SELECT CAST(userid AS VARCHAR) || '_' || CAST(itemid AS VARCHAR) AS recommid, userid, itemid, pref, "
        f"CAST({ts} AS BIGINT) AS timestamp FROM {recs}"
    )


def metrics_sql(recs: str, truth: str) -> str:
    """CTE ``metrics`` of micro-averaged precision and recall."""
    return f"""
m_t AS (SELECT userid, itemid, count(*) AS c FROM {truth} GROUP BY userid, itemid),
m_r AS (SELECT userid, itemid, count(*) AS c FROM {recs} GROUP BY userid, itemid),
m_tu AS (SELECT userid, sum(c) AS n FROM m_t GROUP BY userid),
m_ru AS (SELECT userid, sum(c) AS n FROM m_r GROUP BY userid),
m_h AS (SELECT t.userid, sum(least(t.c, r.c)) AS h FROM m_t t JOIN m_r r
        ON t.userid = r.userid AND t.itemid = r.itemid GROUP BY t.userid),
m_u AS (SELECT tu.userid, tu.n AS nt, ru.n AS nr, coalesce(m_h.h, 0) AS nh
        FROM m_tu tu JOIN m_ru ru ON tu.userid = ru.userid LEFT JOIN m_h ON m_h.userid = tu.userid),
metrics AS (
  SELECT CAST(sum(nt) AS BIGINT) AS n_truth, CAST(sum(nr) AS BIGINT) AS n_recs, CAST(sum(nh) AS BIGINT) AS n_hits,
         {bround_sql("CAST(sum(nh) AS DOUBLE) / sum(nt)")} AS recall,
         {bround_sql("CAST(sum(nh) AS DOUBLE) / sum(nr)")} AS precision
  FROM m_u)"""


RUN_TS = 1546300800

# Usage-log queries (as_of 2019-01-01: 60-day window from 2018-11-02, 10-day from 2018-12-22).

READ_USAGE_LOG_SQL = USAGE_ROWS

LOOKBACK_ROWS_SQL = f"SELECT * FROM ({USAGE_ROWS}) WHERE day >= DATE '2018-11-02'"

PLAYTIME_BOUNDED_ROWS_SQL = f"SELECT * FROM ({USAGE_ROWS}) WHERE playtime > 60 AND playtime < 3600"

WINDOW_ITEM_TOTALS_SQL = f"""
WITH rows AS ({window_rows_sql('2018-11-02')})
SELECT userid, itemid, CAST(sum(playtime) AS BIGINT) AS playtime, CAST(sum(opens) AS BIGINT) AS opens
FROM rows GROUP BY userid, itemid"""

WINDOW_USER_TOTALS_SQL = f"""
WITH rows AS ({window_rows_sql('2018-11-02')})
SELECT userid, CAST(sum(playtime) AS BIGINT) AS playtime_total, CAST(sum(opens) AS BIGINT) AS opens_total
FROM rows GROUP BY userid"""

WINDOW_SHARES_SQL = f"""
WITH rows AS ({window_rows_sql('2018-11-02')}),{_shares('rows')}
SELECT * FROM shares WHERE userid IS NOT NULL"""

OPEN_SHARE_PREFS_SQL = f"""
WITH {open_share_prefs_sql('prefs', '2018-11-02')}
SELECT * FROM prefs WHERE userid IS NOT NULL"""

TIME_OPEN_SHARE_PREFS_SQL = f"""
WITH rows AS ({window_rows_sql('2018-11-02')}),{_shares('rows')}
SELECT userid, itemid, {bround_sql('playtime_share * open_share')} AS pref FROM shares
WHERE userid IS NOT NULL AND playtime_share IS NOT NULL AND open_share IS NOT NULL"""

SHARES_REFRESH_SQL = f"""
WITH rows AS ({window_rows_sql('2018-12-22')}),{_shares('rows')}
SELECT *, open_share * open_share AS pref FROM shares WHERE userid IS NOT NULL"""

LEGACY_PREFS_SQL = f"""
WITH rows AS ({window_rows_sql('2018-11-10')}),{_shares('rows')}
SELECT userid, itemid, {bround_sql('playtime_share * open_share')} AS pref FROM shares
WHERE userid IS NOT NULL AND playtime_share IS NOT NULL AND open_share IS NOT NULL"""

VALID_USAGE_SQL = """
SELECT onlyid AS userid, packagename AS itemid, playtime_sum AS playtime, open_number AS opens,
       CAST(try_strptime(ymd, '%Y%m%d') AS DATE) AS day, ingest_ts
FROM play_log
WHERE onlyid IS NOT NULL AND packagename IS NOT NULL AND regexp_full_match(ymd, '[0-9]{8}')
  AND try_strptime(ymd, '%Y%m%d') IS NOT NULL
  AND playtime_sum IS NOT NULL AND open_number IS NOT NULL AND playtime_sum >= 0 AND open_number >= 0"""

_DAY = "CASE WHEN regexp_full_match(ymd, '[0-9]{8}') THEN CAST(try_strptime(ymd, '%Y%m%d') AS DATE) END"

USAGE_QUALITY_SQL = f"""
WITH t AS (SELECT *, {_DAY} AS day FROM play_log),
n AS (SELECT count(*) AS total FROM play_log),
rep AS (SELECT coalesce(sum(c - 1), 0) AS r FROM (
  SELECT count(*) AS c FROM play_log
  GROUP BY onlyid, packagename, playtime_sum, open_number, ymd, ingest_ts)),
counts AS (
  SELECT 'null_user' AS rule, count(*) FILTER (WHERE onlyid IS NULL) AS n_rows FROM t UNION ALL
  SELECT 'null_item', count(*) FILTER (WHERE packagename IS NULL) FROM t UNION ALL
  SELECT 'bad_day', count(*) FILTER (WHERE day IS NULL) FROM t UNION ALL
  SELECT 'null_playtime', count(*) FILTER (WHERE playtime_sum IS NULL) FROM t UNION ALL
  SELECT 'null_opens', count(*) FILTER (WHERE open_number IS NULL) FROM t UNION ALL
  SELECT 'zero_opens', count(*) FILTER (WHERE open_number = 0) FROM t UNION ALL
  SELECT 'below_range', count(*) FILTER (WHERE playtime_sum <= 60) FROM t UNION ALL
  SELECT 'above_range', count(*) FILTER (WHERE playtime_sum >= 3600) FROM t UNION ALL
  SELECT 'repeat', (SELECT r FROM rep) UNION ALL
  SELECT 'late', count(*) FILTER (
    WHERE day IS NOT NULL AND epoch(ingest_ts) >= epoch(CAST(day + 2 AS TIMESTAMP))) FROM t)
SELECT rule, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rows AS DOUBLE) / (SELECT total FROM n) AS share
FROM counts"""

DEDUPED_USAGE_SQL = """
SELECT onlyid, packagename, playtime_sum, open_number, ymd, min(ingest_ts) AS ingest_ts,
       count(*) AS n_copies
FROM play_log GROUP BY onlyid, packagename, playtime_sum, open_number, ymd"""

DEVICE_SPELLINGS_SQL = """
WITH s AS (
  SELECT onlyid, count(*) AS n,
         translate(regexp_replace(onlyid, '^\\s+|\\s+$', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS device
  FROM play_log WHERE onlyid IS NOT NULL GROUP BY onlyid)
SELECT device, list_sort(list(onlyid)) AS spellings, CAST(sum(n) AS BIGINT) AS n_rows
FROM s GROUP BY device HAVING count(*) >= 2"""

ON_TIME_ROWS = f"""
SELECT DISTINCT onlyid, packagename, playtime_sum, open_number, ymd, ingest_ts, {_DAY} AS day
FROM play_log
WHERE {_DAY} IS NOT NULL AND epoch(ingest_ts) < epoch(CAST({_DAY} + 2 AS TIMESTAMP))"""

INGESTED_USAGE_SQL = ON_TIME_ROWS

STREAMED_DAILY_TOTALS_SQL = f"""
SELECT day, onlyid AS userid, packagename AS itemid, CAST(sum(playtime_sum) AS BIGINT) AS playtime,
       CAST(sum(open_number) AS BIGINT) AS opens, count(*) AS n_rows
FROM ({ON_TIME_ROWS}) WHERE onlyid IS NOT NULL AND packagename IS NOT NULL
GROUP BY day, onlyid, packagename"""

# The daily run and its variants.

_DAILY_CTES = f"""
{open_share_prefs_sql('train', '2018-11-02')},
{open_share_prefs_sql('recent', '2018-12-22')},
{cooccurrence_sql('train', 'sims')},
{top_neighbours_sql('sims', 'nb')},
{rounded_scores_sql('recent', 'nb', 'scores')},
{top_half_sql('scores', 'recs')}"""

DAILY_RECOMMENDATIONS_SQL = f"WITH {_DAILY_CTES}\n{stamped_sql('recs', RUN_TS)}"

DAILY_METRICS_SQL = f"WITH {_DAILY_CTES},{metrics_sql('recs', 'recent')}\nSELECT * FROM metrics"

TRAINING_SIMILARITY_SQL = f"WITH {open_share_prefs_sql('train', '2018-11-02')},{cooccurrence_sql('train', 'sims')}\nSELECT * FROM sims"

TRAINING_NEIGHBOURS_SQL = (
    f"WITH {open_share_prefs_sql('train', '2018-11-02')},{cooccurrence_sql('train', 'sims')},"
    f"{top_neighbours_sql('sims', 'nb')}\nSELECT * FROM nb"
)

UNSEEN_DAILY_SQL = f"""
WITH {open_share_prefs_sql('train', '2018-11-02')},
{open_share_prefs_sql('recent', '2018-12-22')},
{cooccurrence_sql('train', 'sims')},
{exact_scores_sql('recent', 'sims', 'scores')},
unseen AS (SELECT s.* FROM scores s ANTI JOIN recent r ON s.userid = r.userid AND s.itemid = r.itemid),
{top_n_sql('unseen', 'recs', 8)}
{stamped_sql('recs', RUN_TS)}"""

USERS_WITHOUT_RECOMMENDATIONS_SQL = f"""
WITH {_DAILY_CTES},
c AS (SELECT userid, count(*) AS n FROM scores GROUP BY userid),
i AS (SELECT userid, count(*) AS n FROM recent GROUP BY userid)
SELECT i.userid, i.n AS n_items, coalesce(c.n, 0) AS n_candidates
FROM i LEFT JOIN c ON i.userid = c.userid
WHERE i.userid NOT IN (SELECT userid FROM recs)"""

REASONS_SQL = f"""
WITH {_DAILY_CTES},
terms AS (
  SELECT p.userid, l.itemid2 AS itemid, l.itemid1, {bround_sql("p.pref * l.similar")} AS term
  FROM recent p JOIN nb l ON p.itemid = l.itemid1)
SELECT userid, itemid, recs.pref, itemid1 AS reason_itemid, term AS reason_pref,
       count(*) OVER (PARTITION BY userid, itemid) AS n_reasons
FROM recs JOIN terms USING (userid, itemid)
QUALIFY row_number() OVER (PARTITION BY userid, itemid ORDER BY term DESC, itemid1) = 1"""

NEXT_GAMES_SQL = f"""
WITH starts AS (
  SELECT userid, itemid, min(day) AS day FROM ({USAGE_ROWS})
  WHERE userid IS NOT NULL AND itemid IS NOT NULL AND day IS NOT NULL AND playtime > 60 AND playtime < 3600 GROUP BY ALL),
later AS (
  SELECT a.userid, a.itemid, min(b.day) AS day FROM starts a JOIN starts b ON a.userid = b.userid AND b.day > a.day GROUP BY ALL),
went_on AS (SELECT itemid, count(*) AS n FROM later GROUP BY ALL)
SELECT l.itemid AS itemid1, s.itemid AS itemid2, count(*) AS n_users, count(*) / any_value(w.n) AS share
FROM later l JOIN starts s ON s.userid = l.userid AND s.day = l.day JOIN went_on w ON w.itemid = l.itemid
GROUP BY ALL"""

HOLDOUT_METRICS_SQL = f"""
WITH {open_share_prefs_sql('train', '2018-10-23', '2018-12-22')},
{open_share_prefs_sql('recent', '2018-12-12', '2018-12-22')},
{open_share_prefs_sql('truth', '2018-12-22')},
{cooccurrence_sql('train', 'sims')},
{top_neighbours_sql('sims', 'nb')},
{rounded_scores_sql('recent', 'nb', 'scores')},
{top_half_sql('scores', 'recs')},{metrics_sql('recs', 'truth')}
SELECT * FROM metrics"""

SWEEP_METRICS_SQL = f"""
WITH {open_share_prefs_sql('train', '2018-11-02')},
{open_share_prefs_sql('recent', '2018-12-22')},
{cooccurrence_sql('train', 'sims')},
{top_neighbours_sql('sims', 'nb', 32)},
ks AS (SELECT * FROM (VALUES (2), (4), (8), (16), (32)) v(k)),
scores AS (
  SELECT ks.k, p.userid, l.itemid2 AS itemid,
         CAST(sum(CAST({bround_sql("p.pref * l.similar")} AS DECIMAL(24,4))) AS DOUBLE) AS pref
  FROM ks JOIN nb l ON l.rank <= ks.k JOIN recent p ON p.itemid = l.itemid1
  GROUP BY ks.k, p.userid, l.itemid2),
recs AS (
  SELECT k, userid, itemid FROM (
    SELECT *, count(*) OVER (PARTITION BY k, userid) AS c,
           row_number() OVER (PARTITION BY k, userid ORDER BY pref DESC, itemid) AS rk FROM scores)
  WHERE rk <= floor(c * 0.5)),
t AS (SELECT ks.k, r.userid, r.itemid FROM ks, recent r),
mt AS (SELECT k, userid, itemid, count(*) AS c FROM t GROUP BY ALL),
mr AS (SELECT k, userid, itemid, count(*) AS c FROM recs GROUP BY ALL),
tu AS (SELECT k, userid, sum(c) AS n FROM mt GROUP BY ALL),
ru AS (SELECT k, userid, sum(c) AS n FROM mr GROUP BY ALL),
h AS (SELECT mt.k, mt.userid, sum(least(mt.c, mr.c)) AS h FROM mt JOIN mr
      ON mt.k = mr.k AND mt.userid = mr.userid AND mt.itemid = mr.itemid GROUP BY ALL),
u AS (SELECT tu.k, tu.n AS nt, ru.n AS nr, coalesce(h.h, 0) AS nh FROM tu
      JOIN ru ON tu.k = ru.k AND tu.userid = ru.userid
      LEFT JOIN h ON h.k = tu.k AND h.userid = tu.userid)
SELECT CAST(k AS INTEGER) AS k, CAST(sum(nt) AS BIGINT) AS n_truth, CAST(sum(nr) AS BIGINT) AS n_recs,
       CAST(sum(nh) AS BIGINT) AS n_hits,
       {bround_sql("CAST(sum(nh) AS DOUBLE) / sum(nt)")} AS recall,
       {bround_sql("CAST(sum(nh) AS DOUBLE) / sum(nr)")} AS precision
FROM u GROUP BY k"""

SLIDING_PAIR_COUNTS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT userid, itemid FROM ({window_rows_sql('2018-11-02')})
  WHERE userid IS NOT NULL AND itemid IS NOT NULL),
n AS (SELECT itemid, count(*) AS n FROM rows GROUP BY itemid),
k AS (SELECT a.itemid AS itemid1, b.itemid AS itemid2, count(*) AS n_shared
      FROM rows a JOIN rows b ON a.userid = b.userid AND a.itemid <> b.itemid GROUP BY ALL)
SELECT k.itemid1, k.itemid2, k.n_shared, n1.n AS n_1, n2.n AS n_2
FROM k JOIN n n1 ON n1.itemid = k.itemid1 JOIN n n2 ON n2.itemid = k.itemid2"""

# Preference feed and stored links.

CURRENT_PREFERENCES_SQL = f"WITH {CURRENT_PREFS}\nSELECT * FROM current_prefs"

ITEM_STATS_SQL = f"""
WITH {CURRENT_PREFS}
SELECT itemid, count(*) AS n_users, sum(pref * pref) AS sum_sq,
       (SELECT count(DISTINCT userid) FROM current_prefs) AS n_all
FROM current_prefs GROUP BY itemid"""

_PAIR_SUMS = f"""{CURRENT_PREFS},
item AS (SELECT itemid, count(*) AS n, sum(pref * pref) AS q FROM current_prefs GROUP BY itemid),
pair AS (
  SELECT a.itemid AS itemid1, b.itemid AS itemid2, count(*) AS n_shared, sum(a.pref * b.pref) AS dot,
         sum((a.pref - b.pref) * (a.pref - b.pref)) AS sq_diff
  FROM current_prefs a JOIN current_prefs b ON a.userid = b.userid AND a.itemid <> b.itemid
  GROUP BY a.itemid, b.itemid),
n_all AS (SELECT CAST(count(DISTINCT userid) AS DOUBLE) AS n FROM current_prefs),
stats AS (
  SELECT p.*, i1.n AS n_1, i2.n AS n_2, i1.q AS q_1, i2.q AS q_2, (SELECT n FROM n_all) AS n_all
  FROM pair p JOIN item i1 ON i1.itemid = p.itemid1 JOIN item i2 ON i2.itemid = p.itemid2)"""


def _g2(k11: str, k12: str, k21: str, k22: str) -> str:
    """G-squared from the exact determinant; ln(1 + x) is written as 2 * atanh(x / (2 + x))."""
    a, b, c, d = (f"CAST({k} AS HUGEINT)" for k in (k11, k12, k21, k22))

    def cell(count: str, row: str, column: str, sign: str) -> str:
        x = f"({sign}1.0 * CAST({a} * {d} - {b} * {c} AS DOUBLE) / (CAST({row} AS DOUBLE) * CAST({column} AS DOUBLE)))"
        return f"(CASE WHEN {count} = 0 THEN 0.0 ELSE CAST({count} AS DOUBLE) * 2.0 * atanh({x} / (2.0 + {x})) END)"

    cells = (
        f"{cell(a, f'({a} + {b})', f'({a} + {c})', '+')} + {cell(d, f'({c} + {d})', f'({b} + {d})', '+')} + "
        f"{cell(b, f'({a} + {b})', f'({b} + {d})', '-')} + {cell(c, f'({c} + {d})', f'({a} + {c})', '-')}"
    )
    valid = f"{k11} >= 0 AND {k12} >= 0 AND {k21} >= 0 AND {k22} >= 0"
    return f"(CASE WHEN {valid} THEN greatest(0.0, 2.0 * ({cells})) END)"


_LLR_PAIR = _g2("n_shared", "(n_2 - n_shared)", "(n_1 - n_shared)", "(n_all - n_1 - n_2 + n_shared)")

ITEM_PAIR_STATS_SQL = f"""
WITH {_PAIR_SUMS}
SELECT itemid1, itemid2, n_shared, dot, sq_diff FROM stats WHERE itemid1 < itemid2"""

COOCCURRENCE_SQL = f"""
WITH {_PAIR_SUMS}
SELECT itemid1, itemid2, n_shared / sqrt(CAST(n_1 AS DOUBLE) * CAST(n_2 AS DOUBLE)) AS "similar" FROM stats"""

COSINE_SQL = f"""
WITH {_PAIR_SUMS}
SELECT itemid1, itemid2, dot / sqrt(q_1 * q_2) AS "similar" FROM stats WHERE q_1 <> 0 AND q_2 <> 0"""

EUCLIDEAN_SQL = f"""
WITH {_PAIR_SUMS}
SELECT itemid1, itemid2, n_shared / (1.0 + sqrt(sq_diff)) AS "similar" FROM stats"""

LOG_LIKELIHOOD_SQL = f"""
WITH {_PAIR_SUMS}
SELECT itemid1, itemid2, 1.0 - 1.0 / (1.0 + {_LLR_PAIR}) AS "similar" FROM stats"""

ALL_MEASURES_SQL = f"""
WITH {_PAIR_SUMS}
SELECT itemid1, itemid2, n_shared,
       n_shared / sqrt(CAST(n_1 AS DOUBLE) * CAST(n_2 AS DOUBLE)) AS cooccurrence,
       CASE WHEN q_1 <> 0 AND q_2 <> 0 THEN dot / sqrt(q_1 * q_2) END AS cosine,
       n_shared / (1.0 + sqrt(sq_diff)) AS euclidean,
       1.0 - 1.0 / (1.0 + {_LLR_PAIR}) AS log_likelihood
FROM stats"""

SIMILARITY_BY_METHOD_SQL = f"""
WITH {_PAIR_SUMS},
m AS (
  SELECT itemid1, itemid2,
         n_shared / sqrt(CAST(n_1 AS DOUBLE) * CAST(n_2 AS DOUBLE)) AS cooccurrence,
         CASE WHEN q_1 <> 0 AND q_2 <> 0 THEN dot / sqrt(q_1 * q_2) END AS cosine,
         n_shared / (1.0 + sqrt(sq_diff)) AS euclidean,
         1.0 - 1.0 / (1.0 + {_LLR_PAIR}) AS log_likelihood
  FROM stats)
SELECT 'cooccurrence' AS method, itemid1, itemid2, cooccurrence AS "similar" FROM m UNION ALL
SELECT 'cosine', itemid1, itemid2, cosine FROM m WHERE cosine IS NOT NULL UNION ALL
SELECT 'euclidean', itemid1, itemid2, euclidean FROM m UNION ALL
SELECT 'logLikelihoodSimilar', itemid1, itemid2, log_likelihood FROM m UNION ALL
SELECT 'pearson', itemid1, itemid2, cooccurrence FROM m"""

CAPPED_COOCCURRENCE_SQL = f"""
WITH {CURRENT_PREFS},
capped AS (
  SELECT userid, itemid, pref FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY pref DESC, itemid) AS rk FROM current_prefs)
  WHERE rk <= 50),{cooccurrence_sql('capped', 'sims')}
SELECT * FROM sims"""

PAIR_CONTRIBUTION_SQL = f"""
WITH {CURRENT_PREFS},
u AS (SELECT userid, count(*) AS n_items, count(*) * (count(*) - 1) AS n_pairs
      FROM current_prefs GROUP BY userid)
SELECT userid, n_items, n_pairs,
       CAST(n_pairs AS DOUBLE) / NULLIF((SELECT sum(n_pairs) FROM u), 0) AS share
FROM u"""

FEED_TOP_HALF_SQL = f"""
WITH {CURRENT_PREFS},{cooccurrence_sql('current_prefs', 'sims')},{top_neighbours_sql('sims', 'nb')},
{rounded_scores_sql('current_prefs', 'nb', 'scores')},{top_half_sql('scores', 'recs')}
{stamped_sql('recs', RUN_TS)}"""

FEED_UNSEEN_SQL = f"""
WITH {CURRENT_PREFS},{cooccurrence_sql('current_prefs', 'sims')},
{exact_scores_sql('current_prefs', 'sims', 'scores')},
unseen AS (SELECT s.* FROM scores s ANTI JOIN current_prefs p ON s.userid = p.userid AND s.itemid = p.itemid),
{top_n_sql('unseen', 'recs', 8)}
{stamped_sql('recs', RUN_TS)}"""

LLR_SCORES_SQL = f"""
SELECT pair_id, k11, k12, k21, k22, {_g2('k11', 'k12', 'k21', 'k22')} AS g2,
       1.0 - 1.0 / (1.0 + {_g2('k11', 'k12', 'k21', 'k22')}) AS "similar"
FROM llr_counts"""

STORED_TOP_NEIGHBOURS_SQL = f"WITH {CLEAN_LINKS},{top_neighbours_sql('clean_links', 'nb')}\nSELECT * FROM nb"

SIMILAR_ITEMS_LISTS_SQL = f"""
WITH {CLEAN_LINKS},{top_neighbours_sql('clean_links', 'nb')}
SELECT itemid1, list(itemid2 ORDER BY rank) AS neighbours, list("similar" ORDER BY rank) AS scores,
       CAST(count(*) AS INTEGER) AS n
FROM nb GROUP BY itemid1"""

STORED_SCORES_EXACT_SQL = f"WITH {CURRENT_PREFS},{CLEAN_LINKS},{exact_scores_sql('current_prefs', 'clean_links', 's')}\nSELECT * FROM s"

STORED_SCORES_ROUNDED_SQL = (
    f"WITH {CURRENT_PREFS},{CLEAN_LINKS},{rounded_scores_sql('current_prefs', 'clean_links', 's')}\nSELECT * FROM s"
)

STORED_UNSEEN_SQL = f"""
WITH {CURRENT_PREFS},{CLEAN_LINKS},{exact_scores_sql('current_prefs', 'clean_links', 's')}
SELECT s.* FROM s ANTI JOIN current_prefs p ON s.userid = p.userid AND s.itemid = p.itemid"""

STORED_LINKS_TOP_HALF_SQL = f"""
WITH {CURRENT_PREFS},{CLEAN_LINKS},{top_neighbours_sql('clean_links', 'nb')},
{rounded_scores_sql('current_prefs', 'nb', 'scores')},{top_half_sql('scores', 'recs')}
{stamped_sql('recs', RUN_TS)}"""

LINKS_AUDIT_SQL = """
WITH r AS (SELECT coalesce(sum(c - 1), 0) AS n FROM (
       SELECT count(*) AS c FROM item_links GROUP BY itemid1, itemid2, "similar")),
v AS (SELECT count(*) AS n FROM (
       SELECT itemid1, itemid2 FROM item_links WHERE "similar" IS NOT NULL
       GROUP BY itemid1, itemid2 HAVING count(DISTINCT "similar") >= 2)),
p AS (SELECT DISTINCT itemid1, itemid2 FROM item_links WHERE itemid1 <> itemid2),
o AS (SELECT count(*) AS n FROM p a WHERE NOT EXISTS (
       SELECT 1 FROM p b WHERE b.itemid1 = a.itemid2 AND b.itemid2 = a.itemid1))
SELECT 'self_pair' AS issue, CAST(count(*) FILTER (WHERE itemid1 = itemid2) AS BIGINT) AS n FROM item_links
UNION ALL SELECT 'null_similar', count(*) FILTER (WHERE "similar" IS NULL) FROM item_links
UNION ALL SELECT 'repeated_row', (SELECT n FROM r)
UNION ALL SELECT 'conflicting_pair', (SELECT n FROM v)
UNION ALL SELECT 'one_way', (SELECT n FROM o)
UNION ALL SELECT 'above_one', count(*) FILTER (WHERE "similar" > 1) FROM item_links"""

def pair_measures_sql(prefs: str, out: str) -> str:
    """CTE ``{out}``: the four measures for every ordered pair of a preference CTE."""
    return f"""
{out}_i AS (SELECT itemid, count(*) AS n, sum(pref * pref) AS q FROM {prefs} GROUP BY itemid),
{out}_all AS (SELECT CAST(count(DISTINCT userid) AS DOUBLE) AS n FROM {prefs}),
{out}_p AS (
  SELECT a.itemid AS itemid1, b.itemid AS itemid2, count(*) AS n_shared, sum(a.pref * b.pref) AS dot,
         sum((a.pref - b.pref) * (a.pref - b.pref)) AS sq_diff
  FROM {prefs} a JOIN {prefs} b ON a.userid = b.userid AND a.itemid <> b.itemid
  GROUP BY a.itemid, b.itemid),
{out}_s AS (
  SELECT p.*, i1.n AS n_1, i2.n AS n_2, i1.q AS q_1, i2.q AS q_2, (SELECT n FROM {out}_all) AS n_all
  FROM {out}_p p JOIN {out}_i i1 ON i1.itemid = p.itemid1 JOIN {out}_i i2 ON i2.itemid = p.itemid2),
{out} AS (
  SELECT itemid1, itemid2,
         n_shared / sqrt(CAST(n_1 AS DOUBLE) * CAST(n_2 AS DOUBLE)) AS cooccurrence,
         CASE WHEN q_1 <> 0 AND q_2 <> 0 THEN dot / sqrt(q_1 * q_2) END AS cosine,
         n_shared / (1.0 + sqrt(sq_diff)) AS euclidean,
         1.0 - 1.0 / (1.0 + {_LLR_PAIR}) AS log_likelihood
  FROM {out}_s)"""


_MEASURE_COLUMNS = {
    "cooccurrence": "cooccurrence",
    "cosine": "cosine",
    "euclidean": "euclidean",
    "logLikelihoodSimilar": "log_likelihood",
}


def _daily_ctes(as_of: str, method: str = "cooccurrence", places: int | None = None, k: int = 8) -> str:
    day = _dt.date.fromisoformat(as_of)
    train_first = (day - _dt.timedelta(days=60)).isoformat()
    recent_first = (day - _dt.timedelta(days=10)).isoformat()
    column = _MEASURE_COLUMNS.get(method, "cooccurrence")
    value = column if places is None else bround_sql(column, places)
    return f"""
{open_share_prefs_sql('train', train_first)},
{open_share_prefs_sql('recent', recent_first)},
{pair_measures_sql('train', 'measures')},
sims AS (SELECT itemid1, itemid2, {value} AS "similar" FROM measures WHERE {column} IS NOT NULL),
{top_neighbours_sql('sims', 'nb', k)},
{rounded_scores_sql('recent', 'nb', 'scores')},
{top_half_sql('scores', 'recs')}"""


def daily_recommendations_sql(as_of: str, method: str = "cooccurrence", places: int | None = None) -> str:
    """The daily run's recommendations for one ``as_of`` (run_ts = its midnight UTC)."""
    ts = int(_dt.datetime.fromisoformat(as_of).replace(tzinfo=_dt.timezone.utc).timestamp())
    return f"WITH {_daily_ctes(as_of, method, places)}\n{stamped_sql('recs', ts)}"


def daily_metrics_sql(as_of: str, method: str = "cooccurrence", places: int | None = None) -> str:
    return f"WITH {_daily_ctes(as_of, method, places)},{metrics_sql('recs', 'recent')}\nSELECT * FROM metrics"


LLR_DAILY_RECOMMENDATIONS_SQL = daily_recommendations_sql("2019-01-01", "logLikelihoodSimilar", 6)

METHOD_COMPARISON_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS method, * FROM ({daily_metrics_sql('2019-01-01', m, None if m == 'cooccurrence' else 6)})"
    for m in _MEASURE_COLUMNS
)


RECOMMENDATION_COVERAGE_SQL = f"""
WITH {_daily_ctes('2019-01-01')},
g AS (SELECT itemid, count(*) AS n_devices FROM train GROUP BY itemid),
r AS (SELECT itemid, count(*) AS n FROM recs GROUP BY itemid),
t AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM recs)
SELECT g.itemid, g.n_devices, coalesce(r.n, 0) AS n_recommended_to,
       coalesce(r.n / NULLIF((SELECT n FROM t), 0), 0.0) AS share_of_recommendations
FROM g LEFT JOIN r ON g.itemid = r.itemid"""


def _neighbours_sql(as_of: str, name: str) -> str:
    day = _dt.date.fromisoformat(as_of)
    train_first = (day - _dt.timedelta(days=60)).isoformat()
    return f"""
{open_share_prefs_sql(f'{name}_train', train_first)},
{cooccurrence_sql(f'{name}_train', f'{name}_sims')},
{top_neighbours_sql(f'{name}_sims', name)}"""


NEIGHBOUR_DRIFT_SQL = f"""
WITH {_neighbours_sql('2019-01-01', 'nb_now')},
{_neighbours_sql('2018-12-31', 'nb_before')},
b AS (
  SELECT coalesce(a.itemid1, c.itemid1) AS itemid, a.itemid2 AS now2, c.itemid2 AS before2
  FROM nb_now a FULL JOIN nb_before c ON a.itemid1 = c.itemid1 AND a.itemid2 = c.itemid2),
g AS (
  SELECT itemid, count(now2) AS n_now, count(before2) AS n_before,
         count(*) FILTER (WHERE now2 IS NOT NULL AND before2 IS NOT NULL) AS n_common
  FROM b GROUP BY itemid)
SELECT itemid, n_now, n_before, n_common, CAST(n_common AS DOUBLE) / (n_now + n_before - n_common) AS jaccard
FROM g"""


def _backfill_days():
    first = _dt.date(2018, 12, 2)
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range(31)]


BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{d}' AS as_of, * FROM ({daily_recommendations_sql(d)})" for d in _backfill_days()
)

# Recommendation store.

_WINNERS = """
winners AS (
  SELECT recommid, userid, itemid, pref, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY userid, itemid
                                 ORDER BY timestamp DESC, pref DESC, recommid DESC) AS rk
    FROM rec_updates)
  WHERE rk = 1)"""

STORE_UPSERT_SQL = f"""
WITH {_WINNERS}
SELECT s.* FROM user_recs s ANTI JOIN winners w ON s.userid = w.userid AND s.itemid = w.itemid
UNION ALL SELECT * FROM winners"""

LATEST_UPDATES_SQL = """
SELECT recommid, userid, itemid, pref, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY recommid
                               ORDER BY timestamp DESC, pref DESC, userid DESC, itemid DESC) AS rk
  FROM rec_updates)
WHERE rk = 1"""

STORE_EXPORT_SQL = f"""
WITH w AS ({LATEST_UPDATES_SQL})
SELECT s.* FROM user_recs s ANTI JOIN w ON s.recommid = w.recommid
UNION ALL SELECT * FROM w"""

STORE_EXPIRE_SQL = "SELECT * FROM user_recs WHERE timestamp >= 1543708800"

STORE_MAINTENANCE_SQL = f"SELECT * FROM ({STORE_UPSERT_SQL}) WHERE timestamp >= 1543708800"

TEXT_TABLE_SQL = "SELECT userid, itemid, CAST(pref AS FLOAT) AS pref FROM rec_updates"

MIGRATED_RECOMMIDS_SQL = """
SELECT userid || '_' || itemid AS recommid, userid, itemid, pref, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, itemid
                               ORDER BY timestamp DESC, pref DESC, recommid) AS rk
  FROM user_recs)
WHERE rk = 1"""

TOP_N_STORED_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY userid ORDER BY pref DESC, itemid, recommid) AS INTEGER)
         AS rank
  FROM user_recs)
WHERE rank <= 3"""

TOP_HALF_STORED_SQL = """
SELECT recommid, userid, itemid, pref, timestamp FROM (
  SELECT *, count(*) OVER (PARTITION BY userid) AS c,
         row_number() OVER (PARTITION BY userid ORDER BY pref DESC, itemid, recommid) AS rk
  FROM user_recs)
WHERE rk <= floor(c * 0.5)"""

USER_LISTS_SQL = f"""
WITH m AS ({MIGRATED_RECOMMIDS_SQL})
SELECT userid, list(itemid ORDER BY pref DESC, itemid) AS items, list(pref ORDER BY pref DESC, itemid) AS scores,
       CAST(count(*) AS INTEGER) AS n_items, max(timestamp) AS updated
FROM m GROUP BY userid"""

_TRUTH = "truth AS (SELECT * FROM user_prefs WHERE userid IS NOT NULL AND itemid IS NOT NULL)"

USER_HITS_SQL = f"""
WITH {_TRUTH},
t AS (SELECT userid, list_sort(list(itemid)) AS truth_items, count(*) AS n_truth FROM truth GROUP BY userid),
r AS (SELECT userid, list_sort(list(itemid)) AS rec_items, count(*) AS n_recs FROM user_recs GROUP BY userid),
ct AS (SELECT userid, itemid, count(*) AS c FROM truth GROUP BY ALL),
cr AS (SELECT userid, itemid, count(*) AS c FROM user_recs GROUP BY ALL),
h AS (SELECT ct.userid, sum(least(ct.c, cr.c)) AS h FROM ct JOIN cr
      ON ct.userid = cr.userid AND ct.itemid = cr.itemid GROUP BY ct.userid)
SELECT t.userid, t.truth_items, t.n_truth, r.rec_items, r.n_recs, CAST(coalesce(h.h, 0) AS BIGINT) AS n_hits
FROM t JOIN r ON t.userid = r.userid LEFT JOIN h ON h.userid = t.userid"""

STORED_METRICS_SQL = f"WITH {_TRUTH},{metrics_sql('user_recs', 'truth')}\nSELECT * FROM metrics"


UPTAKE_SQL = f"""
WITH recs AS (SELECT recommid, userid, itemid, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS run_day FROM user_recs),
plays AS (SELECT * FROM ({USAGE_ROWS}) WHERE playtime > 60 AND playtime < 3600 AND day IS NOT NULL),
judged AS (
  SELECT run_day,
         EXISTS (SELECT 1 FROM plays p WHERE p.userid = r.userid AND p.itemid = r.itemid
                 AND p.day BETWEEN r.run_day + 1 AND r.run_day + 10) AS played,
         EXISTS (SELECT 1 FROM plays p WHERE p.userid = r.userid AND p.itemid = r.itemid AND p.day <= r.run_day) AS known
  FROM recs r)
SELECT run_day, count(*) AS n_recs, count(*) FILTER (played) AS n_played,
       count(*) FILTER (played AND NOT known) AS n_first, count(*) FILTER (played) / count(*) AS uptake
FROM judged GROUP BY run_day"""

_BY_POPULARITY = """
by_popularity AS (
  SELECT itemid, row_number() OVER (ORDER BY count(*) DESC, itemid) AS place FROM train GROUP BY itemid)"""

POPULARITY_BASELINE_SQL = f"""
WITH {open_share_prefs_sql('train', '2018-10-23', '2018-12-22')},
{open_share_prefs_sql('recent', '2018-12-12', '2018-12-22')},
{open_share_prefs_sql('truth', '2018-12-22')},
{cooccurrence_sql('train', 'sims')},
{top_neighbours_sql('sims', 'nb')},
{rounded_scores_sql('recent', 'nb', 'scores')},
{top_half_sql('scores', 'recs')},{_BY_POPULARITY},
popular AS (
  SELECT u.userid, b.itemid FROM (SELECT userid, count(*) AS m FROM recs GROUP BY userid) u
  JOIN by_popularity b ON b.place <= u.m)
SELECT 'similar' AS recommender, * FROM (WITH {metrics_sql('recs', 'truth')} SELECT * FROM metrics)
UNION ALL
SELECT 'popular' AS recommender, * FROM (WITH {metrics_sql('popular', 'truth')} SELECT * FROM metrics)"""

FILLED_LISTS_SQL = f"""
WITH {_DAILY_CTES},{_BY_POPULARITY},
listed AS (SELECT userid, itemid, pref, row_number() OVER (PARTITION BY userid ORDER BY pref DESC, itemid) AS rank FROM recs),
users AS (SELECT r.userid, (SELECT count(*) FROM recs x WHERE x.userid = r.userid) AS n FROM (SELECT DISTINCT userid FROM recent) r),
free AS (
  SELECT u.userid, u.n, b.itemid, row_number() OVER (PARTITION BY u.userid ORDER BY b.place) AS j
  FROM users u, by_popularity b
  WHERE NOT EXISTS (SELECT 1 FROM recs x WHERE x.userid = u.userid AND x.itemid = b.itemid)
    AND NOT EXISTS (SELECT 1 FROM recent x WHERE x.userid = u.userid AND x.itemid = b.itemid))
SELECT userid, itemid, CAST(rank AS INTEGER) AS rank, 'similar' AS source, pref FROM listed
UNION ALL
SELECT userid, itemid, CAST(n + j AS INTEGER), 'popular', NULL FROM free WHERE n + j <= 8"""
