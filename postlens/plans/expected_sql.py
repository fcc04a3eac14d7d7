"""DuckDB SQL that states what the jobs return.

Each constant is a complete query over the tables registered as views under
their own names. The test suite runs them next to the Spark jobs and compares
the results row for row.
"""

# Posts one row per id, current labels one row per id, and their inner join.
LABELLED_POSTS_CTE = """
WITH p AS (
  SELECT tweet_id, created_at, content, username FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id
      ORDER BY created_at DESC NULLS LAST, content ASC NULLS LAST, username ASC NULLS LAST) AS rn
    FROM posts) WHERE rn = 1),
s AS (
  SELECT tweet_id, emotion, sarcasm, cyberbullying, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id
      ORDER BY scored_at DESC NULLS LAST, emotion ASC NULLS LAST, sarcasm ASC NULLS LAST,
               cyberbullying ASC NULLS LAST) AS rn
    FROM sentiment) WHERE rn = 1),
lp AS (
  SELECT p.tweet_id, p.content, s.emotion, s.sarcasm, s.cyberbullying, p.created_at,
         CAST(timezone('UTC', p.created_at) AS DATE) AS post_date
  FROM p JOIN s USING (tweet_id))
"""

SENTIMENT_JOIN_SQL = LABELLED_POSTS_CTE + """
SELECT tweet_id, content, emotion, sarcasm, cyberbullying, created_at, post_date FROM lp
"""

RACISM_SAMPLE_SQL = LABELLED_POSTS_CTE + """
SELECT content, cyberbullying, sarcasm, emotion, created_at FROM lp
WHERE post_date BETWEEN DATE '2022-05-01' AND DATE '2022-05-04' AND cyberbullying = 'racism'
ORDER BY created_at, tweet_id LIMIT 15
"""

FEAR_WEEK_EXPORT_SQL = LABELLED_POSTS_CTE + """
SELECT tweet_id, content, emotion, sarcasm, cyberbullying, created_at FROM lp
WHERE post_date BETWEEN DATE '2022-05-20' AND DATE '2022-05-26' AND emotion = 'fear'
"""

LABEL_COMBINATION_COUNTS_SQL = LABELLED_POSTS_CTE + """
, combos AS (
  SELECT e.v AS emotion, s.v AS sarcasm, c.v AS cyberbullying
  FROM (VALUES ('sadness'), ('joy'), ('love'), ('anger'), ('fear'), ('surprise')) e(v),
       (VALUES ('normal'), ('sarcasm')) s(v),
       (VALUES ('neutral'), ('racism'), ('sexism')) c(v))
SELECT c.emotion, c.sarcasm, c.cyberbullying, CAST(count(lp.tweet_id) AS BIGINT) AS posts
FROM combos c LEFT JOIN lp
  ON lp.emotion = c.emotion AND lp.sarcasm = c.sarcasm AND lp.cyberbullying = c.cyberbullying
 AND lp.post_date BETWEEN DATE '2022-05-01' AND DATE '2022-05-31'
GROUP BY ALL
"""

# Label lists of the three heads as a table.
DOMAIN_CTE = """
, dom AS (
  SELECT * FROM (VALUES
    ('emotion', 'sadness'), ('emotion', 'joy'), ('emotion', 'love'), ('emotion', 'anger'),
    ('emotion', 'fear'), ('emotion', 'surprise'), ('sarcasm', 'normal'), ('sarcasm', 'sarcasm'),
    ('cyberbullying', 'neutral'), ('cyberbullying', 'racism'), ('cyberbullying', 'sexism')) d(head, label)),
lab AS (
  SELECT tweet_id, post_date, 'emotion' AS head, emotion AS label FROM lp
  UNION ALL SELECT tweet_id, post_date, 'sarcasm', sarcasm FROM lp
  UNION ALL SELECT tweet_id, post_date, 'cyberbullying', cyberbullying FROM lp)
"""

LABEL_SHARE_SQL = LABELLED_POSTS_CTE + DOMAIN_CTE + """
, sel AS (SELECT * FROM lab WHERE post_date BETWEEN DATE '2022-05-01' AND DATE '2022-07-12'),
tot AS (SELECT head, count(label) AS n FROM sel GROUP BY head)
SELECT d.head, d.label, CAST(count(sel.tweet_id) AS BIGINT) AS posts,
       100.0 * count(sel.tweet_id) / NULLIF(any_value(tot.n), 0) AS share_pct
FROM dom d LEFT JOIN sel ON sel.head = d.head AND sel.label = d.label
LEFT JOIN tot ON tot.head = d.head
GROUP BY d.head, d.label
"""

LABEL_DAILY_SQL = LABELLED_POSTS_CTE + DOMAIN_CTE + """
, sel AS (SELECT * FROM lab WHERE post_date IS NOT NULL AND label IS NOT NULL),
days AS (SELECT head, post_date, count(*) AS n FROM sel GROUP BY ALL)
SELECT d.head, days.post_date, d.label, CAST(count(sel.tweet_id) AS BIGINT) AS posts,
       count(sel.tweet_id) / any_value(days.n) AS share
FROM days JOIN dom d ON d.head = days.head
LEFT JOIN sel ON sel.head = d.head AND sel.label = d.label AND sel.post_date = days.post_date
GROUP BY d.head, days.post_date, d.label
"""

EMOTION_DAILY_CTE = LABELLED_POSTS_CTE + """
, emo AS (SELECT * FROM (VALUES ('sadness'), ('joy'), ('love'), ('anger'), ('fear'), ('surprise')) e(emotion)),
sel AS (SELECT * FROM lp WHERE emotion IS NOT NULL AND created_at IS NOT NULL),
days AS (SELECT post_date, count(*) AS n FROM sel GROUP BY post_date),
daily AS (
  SELECT days.post_date, emo.emotion, CAST(count(sel.tweet_id) AS BIGINT) AS posts,
         count(sel.tweet_id) / any_value(days.n) AS share
  FROM days CROSS JOIN emo
  LEFT JOIN sel ON sel.post_date = days.post_date AND sel.emotion = emo.emotion
  GROUP BY days.post_date, emo.emotion),
based AS (
  SELECT a.post_date, a.emotion, a.posts, a.share,
         (SELECT avg(b.share) FROM daily b WHERE b.emotion = a.emotion
            AND b.post_date BETWEEN a.post_date - 7 AND a.post_date - 1) AS baseline
  FROM daily a),
spikes AS (
  SELECT *, row_number() OVER (PARTITION BY emotion ORDER BY excess DESC, post_date) AS rank FROM (
    SELECT *, share - baseline AS excess FROM based WHERE baseline IS NOT NULL))
"""

EMOTION_DAILY_SQL = EMOTION_DAILY_CTE + """
SELECT post_date, emotion, posts, share FROM daily
"""

EMOTION_DAY_OVER_DAY_SQL = EMOTION_DAILY_CTE + """
SELECT a.post_date, a.emotion, a.posts, a.share, b.posts AS prev_posts, b.share AS prev_share,
       a.posts - b.posts AS count_change, a.share - b.share AS share_change,
       CASE WHEN b.posts IS NULL OR b.posts = 0 THEN NULL ELSE (a.posts - b.posts) / b.posts END AS rel_change
FROM daily a LEFT JOIN daily b ON b.emotion = a.emotion AND b.post_date = a.post_date - 1
"""

EMOTION_SPIKE_SQL = EMOTION_DAILY_CTE + """
SELECT emotion, CAST(rank AS INTEGER) AS rank, post_date, share, baseline, excess FROM spikes WHERE rank <= 1
"""

SPIKE_DRILLDOWN_SQL = EMOTION_DAILY_CTE + """
SELECT tweet_id, content, emotion, created_at, post_date FROM lp
WHERE emotion = 'fear' AND post_date = (SELECT post_date FROM spikes WHERE emotion = 'fear' AND rank = 1)
ORDER BY created_at, tweet_id LIMIT 15
"""

EMOTION_TREND_REPORT_SQL = EMOTION_DAILY_CTE + """
SELECT a.post_date, a.emotion, a.posts, a.share, a.share - p.share AS share_change, a.baseline,
       coalesce(s.rank = 1, false) AS is_spike
FROM based a
LEFT JOIN daily p ON p.emotion = a.emotion AND p.post_date = a.post_date - 1
LEFT JOIN spikes s ON s.emotion = a.emotion AND s.post_date = a.post_date AND s.rank = 1
"""

DAILY_VOLUME_SQL = LABELLED_POSTS_CTE + """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS post_date, CAST(count(*) AS BIGINT) AS posts
FROM p WHERE created_at IS NOT NULL GROUP BY 1
"""

# Hashed token counts per post and bucket (512 buckets), from posts one row per id.
TOKEN_COUNTS_CTE = LABELLED_POSTS_CTE + """
, tok AS (
  SELECT tweet_id, unnest(regexp_extract_all(lower(content), '[\\p{L}\\p{N}]+')) AS t
  FROM p WHERE content IS NOT NULL),
code AS (SELECT tweet_id, ('0x' || left(md5(t), 8))::BIGINT AS h FROM tok),
cnt AS (
  SELECT tweet_id, h % 512 AS bucket, sum(CASE WHEN h < 2147483648 THEN 1 ELSE -1 END) AS c
  FROM code GROUP BY ALL),
dom AS (
  SELECT * FROM (VALUES
    ('emotion', 'sadness', 1), ('emotion', 'joy', 2), ('emotion', 'love', 3), ('emotion', 'anger', 4),
    ('emotion', 'fear', 5), ('emotion', 'surprise', 6), ('sarcasm', 'normal', 1), ('sarcasm', 'sarcasm', 2),
    ('cyberbullying', 'neutral', 1), ('cyberbullying', 'racism', 2), ('cyberbullying', 'sexism', 3)) d(head, label, ord)),
sc AS (
  SELECT cnt.tweet_id, w.head, w.label, sum(cnt.c * w.weight) AS score
  FROM cnt JOIN head_weights w ON w.bucket = cnt.bucket GROUP BY ALL),
allsc AS (
  SELECT p.tweet_id, d.head, d.label, d.ord, coalesce(sc.score, 0) AS score
  FROM p CROSS JOIN dom d
  LEFT JOIN sc ON sc.tweet_id = p.tweet_id AND sc.head = d.head AND sc.label = d.label
  WHERE p.content IS NOT NULL),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id, head ORDER BY score DESC, ord) AS rn FROM allsc)
  WHERE rn = 1)
"""


def classify_sql(head: str) -> str:
    """DuckDB SQL for one head's label and best score per post."""
    return TOKEN_COUNTS_CTE + f"""
SELECT p.tweet_id, b.label AS {head}, CAST(b.score AS DOUBLE) AS score
FROM p LEFT JOIN best b ON b.tweet_id = p.tweet_id AND b.head = '{head}'
"""


CLASSIFY_EMOTION_SQL = classify_sql("emotion")
CLASSIFY_SARCASM_SQL = classify_sql("sarcasm")
CLASSIFY_CYBERBULLYING_SQL = classify_sql("cyberbullying")

LINEAR_MODEL_INFERENCE_SQL = TOKEN_COUNTS_CTE + """
, lists AS (
  SELECT tweet_id,
    list(CAST(score AS DOUBLE) ORDER BY ord) FILTER (WHERE head = 'emotion') AS emotion_scores,
    list(CAST(score AS DOUBLE) ORDER BY ord) FILTER (WHERE head = 'sarcasm') AS sarcasm_scores,
    list(CAST(score AS DOUBLE) ORDER BY ord) FILTER (WHERE head = 'cyberbullying') AS cyberbullying_scores
  FROM allsc GROUP BY tweet_id)
SELECT p.tweet_id, l.emotion_scores, l.sarcasm_scores, l.cyberbullying_scores
FROM p LEFT JOIN lists l USING (tweet_id)
"""

ENCODE_POSTS_512_SQL = TOKEN_COUNTS_CTE + """
, norm AS (SELECT tweet_id, sqrt(sum(c * c)) AS n FROM cnt GROUP BY tweet_id),
grid AS (
  SELECT p.tweet_id, g.bucket FROM p CROSS JOIN range(512) g(bucket) WHERE p.content IS NOT NULL)
SELECT grid.tweet_id,
  list(CAST(CASE WHEN coalesce(norm.n, 0) = 0 THEN 0 ELSE coalesce(cnt.c, 0) / norm.n END AS FLOAT)
       ORDER BY grid.bucket) AS embedding
FROM grid
LEFT JOIN cnt ON cnt.tweet_id = grid.tweet_id AND cnt.bucket = grid.bucket
LEFT JOIN norm ON norm.tweet_id = grid.tweet_id
GROUP BY grid.tweet_id
"""

# Dump rows with their validation outcome and typed fields.
DUMP_CHECK_CTE = """
WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
         THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S%z') END AS ts,
    CASE WHEN regexp_full_match(tweet_id, '[0-9]{1,19}') THEN TRY_CAST(tweet_id AS BIGINT) END AS tid,
    TRY_CAST(regexp_extract(dump_name, '^tweet_dump_([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$', 1) AS DATE) AS dday
  FROM dump_rows),
checked AS (
  SELECT *,
    CASE WHEN datetime = 'Datetime' AND tweet_id = 'Tweet Id' THEN 'header'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN tid IS NULL THEN 'bad_id' END AS reason
  FROM typed)
"""

DUMP_TYPED_SCAN_SQL = DUMP_CHECK_CTE + """
SELECT dday AS dump_day, ts AS created_at, tid AS tweet_id, text, username FROM typed
"""

DUMP_QUARANTINE_SQL = DUMP_CHECK_CTE + """
SELECT dump_name, datetime, tweet_id, text, username, reason FROM checked WHERE reason IS NOT NULL
"""

DUMP_LOAD_REPORT_SQL = DUMP_CHECK_CTE + """
SELECT dump_name, any_value(dday) AS dump_day,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS quarantined,
  CAST(count(DISTINCT tid) FILTER (WHERE reason IS NULL) AS BIGINT) AS posts,
  CAST(count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT tid) FILTER (WHERE reason IS NULL) AS BIGINT) AS repeats,
  CAST(count(DISTINCT tid) FILTER (WHERE reason IS NULL AND CAST(timezone('UTC', ts) AS DATE) <> dday) AS BIGINT) AS outside_day
FROM checked GROUP BY dump_name
"""

DUMP_LOADED_CTE = DUMP_CHECK_CTE + """
, loaded AS (
  SELECT tid AS tweet_id, ts AS created_at, text AS content, username,
         CAST(timezone('UTC', ts) AS DATE) AS post_date FROM (
    SELECT *, row_number() OVER (PARTITION BY tid
      ORDER BY ts DESC NULLS LAST, text ASC NULLS LAST, username ASC NULLS LAST) AS rn
    FROM checked WHERE reason IS NULL) WHERE rn = 1)
"""

DUMP_BULK_LOAD_SQL = DUMP_LOADED_CTE + """
SELECT tweet_id, created_at, content, username, post_date FROM loaded
"""

POSTS_DEDUPE_SQL = LABELLED_POSTS_CTE + """
SELECT tweet_id, created_at, content, username, CAST(timezone('UTC', created_at) AS DATE) AS post_date FROM p
"""

POSTS_MERGE_SQL = DUMP_LOADED_CTE + """
, p AS (
  SELECT tweet_id, created_at, content, username FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id
      ORDER BY created_at DESC NULLS LAST, content ASC NULLS LAST, username ASC NULLS LAST) AS rn
    FROM posts) WHERE rn = 1)
SELECT tweet_id, created_at, content, username, CAST(timezone('UTC', created_at) AS DATE) AS post_date FROM p
UNION ALL
SELECT * FROM loaded WHERE tweet_id NOT IN (SELECT tweet_id FROM posts)
"""

DAILY_CAP_SQL = LABELLED_POSTS_CTE + """
SELECT tweet_id, created_at, content, username, post_date FROM (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS post_date,
         row_number() OVER (PARTITION BY CAST(timezone('UTC', created_at) AS DATE)
                            ORDER BY created_at DESC, tweet_id) AS rn
  FROM p WHERE created_at IS NOT NULL) WHERE rn <= 50
"""

CSV_DUMP_ROUND_TRIP_SQL = """
SELECT tweet_id, date_trunc('second', created_at) AS created_at, nullif(content, '') AS content, username,
       CAST(timezone('UTC', created_at) AS DATE) AS post_date
FROM posts WHERE created_at IS NOT NULL
"""

# Raw English posts, one row per id (smallest content, then user name, nulls last).
ENGLISH_CTE = """
WITH en AS (
  SELECT id, date, content, "user".username AS username FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY content ASC NULLS LAST, "user".username ASC NULLS LAST, date) AS rn
    FROM scraped_posts WHERE lang = 'en') WHERE rn = 1)
"""

ENGLISH_POSTS_SQL = ENGLISH_CTE + """
SELECT id AS tweet_id, date AS created_at, nullif(content, '') AS content, username,
       CAST(timezone('UTC', date) AS DATE) AS post_date FROM en
"""

COLLECT_DAY_DUMP_SQL = ENGLISH_CTE + """
SELECT date_trunc('second', date) AS datetime, id AS tweet_id, nullif(content, '') AS text, username FROM (
  SELECT *, row_number() OVER (ORDER BY date DESC, id) AS rn FROM en
  WHERE date >= TIMESTAMPTZ '2022-05-24 00:00:00+00' AND date < TIMESTAMPTZ '2022-05-25 00:00:00+00')
WHERE rn <= 2000000
"""


def dbscan_cte(epsilon: float, min_pts: int, first_two: bool = False) -> str:
    """Brute-force DBSCAN in SQL: all pairs by ``list_distance``, components by recursion.

    Defines ``pts(id, value)``, ``pairs(src, dst, distance)``, ``nb``, ``core``,
    ``comp(id, component)`` and ``assigned(point, component, role)``.
    """
    value = "list_slice(value, 1, 2)" if first_two else "value"
    return f"""
WITH RECURSIVE v AS (
  SELECT tweet_id, embeddings FROM post_vectors
  WHERE embeddings IS NOT NULL AND len(embeddings) = 256 AND list_count(embeddings) = 256),
full_pts AS (SELECT tweet_id AS id, CAST(min(embeddings) AS DOUBLE[]) AS value FROM v GROUP BY tweet_id),
pts AS (SELECT id, {value} AS value FROM full_pts),
pairs AS (
  SELECT a.id AS src, b.id AS dst, list_distance(a.value, b.value) AS distance
  FROM pts a JOIN pts b ON list_distance(a.value, b.value) <= {epsilon}),
nb AS (SELECT src AS id, count(*) AS neighbours FROM pairs GROUP BY src),
core AS (SELECT id FROM nb WHERE neighbours >= {min_pts}),
ce AS (
  SELECT p.src, p.dst FROM pairs p JOIN core c1 ON c1.id = p.src JOIN core c2 ON c2.id = p.dst),
lab(id, root) AS (
  SELECT id, id FROM core
  UNION
  SELECT ce.dst, lab.root FROM lab JOIN ce ON ce.src = lab.id WHERE lab.root < ce.dst),
comp AS (SELECT id, min(root) AS component FROM lab GROUP BY id),
border AS (
  SELECT p.src AS id, min(c.component) AS component FROM pairs p JOIN comp c ON c.id = p.dst
  WHERE p.src NOT IN (SELECT id FROM core) GROUP BY p.src),
assigned AS (
  SELECT pts.id AS point, coalesce(comp.component, border.component) AS component,
         CASE WHEN comp.id IS NOT NULL THEN 'core' WHEN border.id IS NOT NULL THEN 'border' ELSE 'noise' END AS role
  FROM pts LEFT JOIN comp ON comp.id = pts.id LEFT JOIN border ON border.id = pts.id)
"""


TOPIC_DBSCAN_CTE = dbscan_cte(1.0, 5)

POINTS_FROM_VECTORS_SQL = TOPIC_DBSCAN_CTE + "SELECT id, value FROM full_pts"
EPS_NEIGHBORS_SQL = TOPIC_DBSCAN_CTE + "SELECT src, dst, distance FROM pairs"
K_DISTANCES_SQL = TOPIC_DBSCAN_CTE + """
SELECT a.id, CASE WHEN count(*) >= 5 THEN list_sort(list(list_distance(a.value, b.value)))[5] END AS k_distance
FROM full_pts a JOIN full_pts b ON true GROUP BY a.id
"""
CORE_POINTS_SQL = TOPIC_DBSCAN_CTE + "SELECT id, CAST(neighbours AS BIGINT) AS neighbours FROM nb WHERE neighbours >= 5"
CONNECTED_COMPONENTS_SQL = TOPIC_DBSCAN_CTE + "SELECT id, component FROM comp"
DBSCAN_SQL = TOPIC_DBSCAN_CTE + "SELECT point, component, role FROM assigned"
DBSCAN_FIRST_TWO_SQL = dbscan_cte(0.03, 5, first_two=True) + "SELECT point, component, role FROM assigned"
CLUSTER_JOIN_SQL = TOPIC_DBSCAN_CTE + """
SELECT full_pts.id, full_pts.value, a.component, a.role FROM full_pts LEFT JOIN assigned a ON a.point = full_pts.id
"""
CLUSTER_PLOT_POINTS_SQL = TOPIC_DBSCAN_CTE + """
SELECT full_pts.id, full_pts.value[1] AS x_coord, full_pts.value[2] AS y_coord, a.component
FROM full_pts LEFT JOIN assigned a ON a.point = full_pts.id
"""
CLUSTER_SUMMARY_SQL = TOPIC_DBSCAN_CTE + """
, member AS (
  SELECT a.component, a.role, full_pts.value FROM assigned a JOIN full_pts ON full_pts.id = a.point
  WHERE a.component IS NOT NULL),
elems AS (
  SELECT component, i, avg(value[i]) AS m FROM member, range(1, 257) r(i) GROUP BY component, i),
cent AS (SELECT component, list(m ORDER BY i) AS centroid FROM elems GROUP BY component)
SELECT s.component, s.size, s.cores, cent.centroid FROM (
  SELECT component, CAST(count(*) AS BIGINT) AS size, CAST(count(*) FILTER (WHERE role = 'core') AS BIGINT) AS cores
  FROM member GROUP BY component) s JOIN cent USING (component)
"""
DISTINCT_COMPONENTS_SQL = TOPIC_DBSCAN_CTE + "SELECT DISTINCT component FROM assigned WHERE component IS NOT NULL"
ASSIGNMENT_PREVIEW_SQL = TOPIC_DBSCAN_CTE + "SELECT point, component, role FROM assigned ORDER BY point LIMIT 10"
TOPIC_EMOTION_MIX_SQL = TOPIC_DBSCAN_CTE + """
, s AS (
  SELECT tweet_id, emotion FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id
      ORDER BY scored_at DESC NULLS LAST, emotion ASC NULLS LAST, sarcasm ASC NULLS LAST,
               cyberbullying ASC NULLS LAST) AS rn
    FROM sentiment) WHERE rn = 1),
lbl AS (
  SELECT a.component, s.emotion FROM assigned a JOIN s ON s.tweet_id = a.point
  WHERE a.component IS NOT NULL AND s.emotion IS NOT NULL),
tot AS (SELECT component, count(*) AS n FROM lbl GROUP BY component),
emo AS (SELECT * FROM (VALUES ('sadness'), ('joy'), ('love'), ('anger'), ('fear'), ('surprise')) e(emotion))
SELECT tot.component, emo.emotion, CAST(count(lbl.emotion) AS BIGINT) AS posts, count(lbl.emotion) / any_value(tot.n) AS share
FROM tot CROSS JOIN emo LEFT JOIN lbl ON lbl.component = tot.component AND lbl.emotion = emo.emotion
GROUP BY tot.component, emo.emotion
"""
CLUSTER_EXAMPLES_SQL = TOPIC_DBSCAN_CTE + """
, p AS (
  SELECT tweet_id, content FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id
      ORDER BY created_at DESC NULLS LAST, content ASC NULLS LAST, username ASC NULLS LAST) AS rn
    FROM posts) WHERE rn = 1 AND content IS NOT NULL)
SELECT component, tweet_id, content FROM (
  SELECT a.component, p.tweet_id, p.content, row_number() OVER (PARTITION BY a.component ORDER BY p.tweet_id) AS r
  FROM assigned a JOIN p ON p.tweet_id = a.point WHERE a.component IS NOT NULL) WHERE r <= 5
"""

CURRENT_LABELS_SQL = LABELLED_POSTS_CTE + """
SELECT tweet_id, emotion, sarcasm, cyberbullying, scored_at FROM s
"""

SCORING_RUNS_SQL = LABELLED_POSTS_CTE + """
SELECT r.scored_at, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT r.tweet_id) AS BIGINT) AS posts,
  CAST(count(DISTINCT r.tweet_id) FILTER (WHERE p.tweet_id IS NULL) AS BIGINT) AS orphans,
  min(CAST(timezone('UTC', p.created_at) AS DATE)) AS first_day,
  max(CAST(timezone('UTC', p.created_at) AS DATE)) AS last_day
FROM sentiment r LEFT JOIN p USING (tweet_id) GROUP BY r.scored_at
"""

RESCORE_CHANGES_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id
    ORDER BY scored_at ASC, emotion ASC NULLS LAST, sarcasm ASC NULLS LAST, cyberbullying ASC NULLS LAST) AS rn
    FROM sentiment) WHERE rn = 1),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id
    ORDER BY scored_at DESC, emotion ASC NULLS LAST, sarcasm ASC NULLS LAST, cyberbullying ASC NULLS LAST) AS rn
    FROM sentiment) WHERE rn = 1)
SELECT f.tweet_id, f.scored_at AS first_scored_at, l.scored_at AS last_scored_at,
  f.emotion AS first_emotion, l.emotion AS last_emotion, f.sarcasm AS first_sarcasm, l.sarcasm AS last_sarcasm,
  f.cyberbullying AS first_cyberbullying, l.cyberbullying AS last_cyberbullying
FROM f JOIN l USING (tweet_id)
WHERE f.scored_at <> l.scored_at AND (f.emotion IS DISTINCT FROM l.emotion OR f.sarcasm IS DISTINCT FROM l.sarcasm
  OR f.cyberbullying IS DISTINCT FROM l.cyberbullying)
"""

LABEL_COVERAGE_DAILY_SQL = LABELLED_POSTS_CTE + """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS post_date, CAST(count(*) AS BIGINT) AS posts,
  CAST(count(*) FILTER (WHERE tweet_id IN (SELECT tweet_id FROM sentiment)) AS BIGINT) AS scored,
  CAST(count(*) FILTER (WHERE tweet_id NOT IN (SELECT tweet_id FROM sentiment)) AS BIGINT) AS unscored,
  count(*) FILTER (WHERE tweet_id NOT IN (SELECT tweet_id FROM sentiment)) = 0 AS complete
FROM p WHERE created_at IS NOT NULL GROUP BY 1
"""

UNSCORED_POSTS_SQL = LABELLED_POSTS_CTE + """
SELECT tweet_id, created_at, content, username, CAST(timezone('UTC', created_at) AS DATE) AS post_date
FROM p WHERE tweet_id NOT IN (SELECT tweet_id FROM sentiment)
"""


def export_vectors_sql(where: str, dim: int = 256) -> str:
    """Unit-length hashed token counts of dump texts: one row per (dump, id)."""
    return f"""
WITH r AS (
  SELECT dump_name, TRY_CAST(tweet_id AS BIGINT) AS tid, text FROM dump_rows
  WHERE regexp_full_match(tweet_id, '[0-9]{{1,19}}') AND TRY_CAST(tweet_id AS BIGINT) IS NOT NULL
    AND text IS NOT NULL AND {where}),
one AS (SELECT dump_name, tid, min(text) AS text FROM r GROUP BY dump_name, tid),
tok AS (SELECT dump_name, tid, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS t FROM one),
code AS (SELECT dump_name, tid, ('0x' || left(md5(t), 8))::BIGINT AS h FROM tok),
cnt AS (
  SELECT dump_name, tid, h % {dim} AS bucket, sum(CASE WHEN h < 2147483648 THEN 1 ELSE -1 END) AS c
  FROM code GROUP BY ALL),
norm AS (SELECT dump_name, tid, sqrt(sum(c * c)) AS n FROM cnt GROUP BY ALL),
grid AS (SELECT one.dump_name, one.tid, g.bucket FROM one CROSS JOIN range({dim}) g(bucket))
SELECT grid.dump_name, grid.tid AS tweet_id,
  list(CAST(CASE WHEN coalesce(norm.n, 0) = 0 THEN 0 ELSE coalesce(cnt.c, 0) / norm.n END AS FLOAT)
       ORDER BY grid.bucket) AS embeddings
FROM grid
LEFT JOIN cnt ON cnt.dump_name = grid.dump_name AND cnt.tid = grid.tid AND cnt.bucket = grid.bucket
LEFT JOIN norm ON norm.dump_name = grid.dump_name AND norm.tid = grid.tid
GROUP BY grid.dump_name, grid.tid
"""


EMBEDDING_EXPORT_SQL = (
    "SELECT tweet_id, embeddings FROM ("
    + export_vectors_sql("dump_name = 'tweet_dump_2022-05-21.csv'")
    + ")"
)

EMBEDDING_BACKFILL_SQL = (
    "SELECT CAST(regexp_extract(dump_name, 'tweet_dump_([0-9-]+)\\.csv', 1) AS DATE) AS dump_day, tweet_id, embeddings FROM ("
    + export_vectors_sql("regexp_full_match(dump_name, 'tweet_dump_[0-9]{4}-[0-9]{2}-[0-9]{2}\\.csv')")
    + ")"
)

STREAM_DAILY_VOLUME_SQL = """
SELECT CAST(timezone('UTC', d) AS DATE) AS post_date, CAST(count(*) AS BIGINT) AS posts
FROM (SELECT id, min(date) AS d FROM scraped_posts WHERE lang = 'en' GROUP BY id) GROUP BY 1
"""

LABEL_SPIKE_SQL = LABELLED_POSTS_CTE + DOMAIN_CTE + """
, sel AS (SELECT * FROM lab WHERE post_date IS NOT NULL AND label IS NOT NULL),
days AS (SELECT head, post_date, count(*) AS n FROM sel GROUP BY ALL),
daily AS (
  SELECT d.head, days.post_date, d.label, count(sel.tweet_id) / any_value(days.n) AS share
  FROM days JOIN dom d ON d.head = days.head
  LEFT JOIN sel ON sel.head = d.head AND sel.label = d.label AND sel.post_date = days.post_date
  GROUP BY d.head, days.post_date, d.label),
based AS (
  SELECT a.*, (SELECT avg(b.share) FROM daily b WHERE b.head = a.head AND b.label = a.label
                 AND b.post_date BETWEEN a.post_date - 7 AND a.post_date - 1) AS baseline
  FROM daily a)
SELECT head, label, CAST(rank AS INTEGER) AS rank, post_date, share, baseline, excess FROM (
  SELECT *, share - baseline AS excess,
         row_number() OVER (PARTITION BY head, label ORDER BY share - baseline DESC, post_date) AS rank
  FROM based WHERE baseline IS NOT NULL) WHERE rank <= 1
"""

SPIKE_TERMS_SQL = EMOTION_DAILY_CTE + """
, near AS (
  SELECT lp.emotion, lp.content, k.post_date AS spike, lp.post_date = k.post_date AS on_day
  FROM lp JOIN spikes k ON k.emotion = lp.emotion AND k.rank = 1
  WHERE lp.content IS NOT NULL AND lp.post_date BETWEEN k.post_date - 7 AND k.post_date),
totals AS (
  SELECT emotion, count(*) FILTER (on_day) AS n, count(*) FILTER (NOT on_day) AS m FROM near GROUP BY emotion),
words AS (
  SELECT emotion, spike, on_day,
         unnest(list_distinct(regexp_extract_all(lower(content), '[\\p{L}\\p{N}]+'))) AS token FROM near),
counted AS (
  SELECT emotion, spike, token, count(*) FILTER (on_day) AS a, count(*) FILTER (NOT on_day) AS b
  FROM words GROUP BY ALL HAVING a > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY emotion
    ORDER BY CASE WHEN m = 0 THEN a ELSE a * m - b * n END DESC, token) AS rank
  FROM counted JOIN totals USING (emotion))
SELECT emotion, CAST(rank AS INTEGER) AS rank, spike AS post_date, token, a AS posts, a / n AS share,
       coalesce(b / nullif(m, 0), 0) AS baseline, a / n - coalesce(b / nullif(m, 0), 0) AS excess
FROM ranked WHERE rank <= 20
"""

CYBERBULLYING_TARGETS_SQL = LABELLED_POSTS_CTE + """
, mentioned AS (
  SELECT cyberbullying, lower(p.username) AS author,
         unnest(list_distinct(list_transform(
           regexp_extract_all(lp.content, '(^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 2), lambda x: lower(x)))) AS account
  FROM lp JOIN p USING (tweet_id) WHERE lp.content IS NOT NULL AND cyberbullying IS NOT NULL)
SELECT account, count(*) FILTER (cyberbullying = 'racism') AS racism,
       count(*) FILTER (cyberbullying = 'sexism') AS sexism, count(*) AS mentions,
       count(DISTINCT author) FILTER (cyberbullying IN ('racism', 'sexism')) AS authors
FROM mentioned GROUP BY account HAVING racism + sexism > 0
"""

COLLECT_PERIOD_DUMPS_SQL = """
SELECT day AS dump_day, date_trunc('second', date) AS datetime, id AS tweet_id, nullif(content, '') AS text, username
FROM (
  SELECT *, row_number() OVER (PARTITION BY id, day
    ORDER BY content ASC NULLS LAST, username ASC NULLS LAST, date) AS rn
  FROM (SELECT id, date, content, "user".username AS username, CAST(timezone('UTC', date) AS DATE) AS day
        FROM scraped_posts WHERE lang = 'en'))
WHERE rn = 1 AND day BETWEEN DATE '2022-05-01' AND DATE '2022-07-12'
"""
