"""Independent SQL statements of what several jobs compute, for DuckDB.

They read the stored input tables registered as views under their own names and
restate the rules (time text, amounts, JSON validity, profile rules) in plain SQL,
so the Spark jobs can be compared with a second, unrelated implementation. The
shared ``VALID_EVENTS`` prefix defines the valid rows of both exports.
"""

from __future__ import annotations

# Valid billing rows (sub_events), valid analytics records (ana_events) and both
# (all_events), in the unified layout without event_parameters.
VALID_EVENTS = r"""
WITH sub_parts AS (
  SELECT *,
    regexp_extract(event_datetime,
      '^([A-Za-z]+)[\s\p{Zs}\x{85}\x{2028}\x{2029}]+([0-9]{1,2}),[\s\p{Zs}\x{85}\x{2028}\x{2029}]+([0-9]{4}),[\s\p{Zs}\x{85}\x{2028}\x{2029}]+([0-9]{1,2}):([0-9]{1,2})[\s\p{Zs}\x{85}\x{2028}\x{2029}]+([AaPp][Mm])$',
      ['mon', 'd', 'y', 'h', 'mi', 'ap']) AS p
  FROM subscription_rows
),
sub_checked AS (
  SELECT *,
    CASE WHEN p.mon <> ''
          AND list_position(['january','february','march','april','may','june','july','august',
                             'september','october','november','december'], lower(p.mon)) IS NOT NULL
          AND TRY_CAST(p.h AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(p.mi AS INTEGER) BETWEEN 0 AND 59
    THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d', TRY_CAST(p.y AS INTEGER),
            list_position(['january','february','march','april','may','june','july','august',
                           'september','october','november','december'], lower(p.mon)),
            TRY_CAST(p.d AS INTEGER),
            TRY_CAST(p.h AS INTEGER) % 12 + CASE WHEN lower(p.ap) = 'pm' THEN 12 ELSE 0 END,
            TRY_CAST(p.mi AS INTEGER)), '%Y-%m-%d %H:%M') END AS ts,
    CASE WHEN regexp_full_match(proceeds_usd, '[+-]?[0-9]+(\.[0-9]{1,9})?')
         THEN TRY_CAST(proceeds_usd AS DECIMAL(38, 9)) END AS proceeds,
    CASE WHEN regexp_full_match(profile_total_revenue_usd, '[+-]?[0-9]+(\.[0-9]{1,9})?')
         THEN TRY_CAST(profile_total_revenue_usd AS DECIMAL(38, 9)) END AS total
  FROM sub_parts
),
sub_flagged AS (
  SELECT *,
    CASE WHEN ts IS NULL THEN 'bad_timestamp'
         WHEN (proceeds_usd IS NOT NULL AND proceeds IS NULL)
           OR (profile_total_revenue_usd IS NOT NULL AND total IS NULL) THEN 'bad_amount' END AS error
  FROM sub_checked
),
sub_events AS (
  SELECT 'subscription' AS source, source_file, CAST(NULL AS VARCHAR) AS member, record_index,
         coalesce(user_id, profile_id) AS user_id, user_id AS raw_user_id, "Event_Name" AS event_name,
         CAST(epoch(ts) AS BIGINT) AS event_datetime, proceeds AS proceeds_usd,
         total AS profile_total_revenue_usd, cancellation_reason, vendor_product_id,
         CAST(ts AS TIMESTAMP) AS event_ts
  FROM sub_flagged WHERE error IS NULL
),
ana_json AS (
  SELECT *, CASE WHEN json_valid(record) THEN record END AS jr FROM analytics_records
),
ana_checked AS (
  SELECT *,
    CASE WHEN json_type(jr) = 'OBJECT' THEN
      CASE WHEN json_type(jr, '$.event_timestamp') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(jr, '$.event_timestamp') AS BIGINT)
           WHEN json_type(jr, '$.event_timestamp') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(jr, '$.event_timestamp'), '[0-9]+')
             THEN TRY_CAST(json_extract_string(jr, '$.event_timestamp') AS BIGINT) END
    END AS micros,
    coalesce(json_type(jr) = 'OBJECT', false) AS is_object
  FROM ana_json
),
ana_flagged AS (
  SELECT *, CASE WHEN NOT is_object THEN 'bad_json' WHEN micros IS NULL THEN 'bad_timestamp' END AS error
  FROM ana_checked
),
ana_valid AS (SELECT * FROM ana_flagged WHERE error IS NULL),
ana_events AS (
  SELECT 'analytics' AS source, source_file, member, record_index,
         CASE WHEN json_type(record, '$.user_id') = 'VARCHAR' THEN json_extract_string(record, '$.user_id') END AS user_id,
         CASE WHEN json_type(record, '$.event_name') = 'VARCHAR' THEN json_extract_string(record, '$.event_name') END AS event_name,
         micros AS event_datetime, make_timestamp(micros) AS event_ts, record
  FROM ana_valid
),
all_events AS (
  SELECT source, source_file, member, record_index, user_id, event_name, event_datetime, event_ts,
         proceeds_usd, profile_total_revenue_usd, cancellation_reason, vendor_product_id
  FROM sub_events
  UNION ALL
  SELECT source, source_file, member, record_index, user_id, event_name, event_datetime, event_ts,
         NULL, NULL, NULL, NULL
  FROM ana_events
)
"""

# Profiles from both feeds under the lifecycle rules (appended to VALID_EVENTS).
PROFILES = r""",
creations AS (
  SELECT user_id, struct_pack(t := event_ts, f := source_file, m := coalesce(member, ''), i := record_index) AS o,
         json_extract_string(record, '$.geo.city') AS city,
         json_extract_string(record, '$.geo.region') AS region,
         json_extract_string(record, '$.geo.country') AS country,
         json_extract_string(record, '$.platform') AS os,
         json_extract_string(record, '$.app_info.version') AS app_version,
         TRY_CAST(json_extract_string(record, '$.user_first_touch_timestamp') AS BIGINT) AS install_date,
         CASE upper(json_extract_string(record, '$.platform'))
           WHEN 'ANDROID' THEN json_extract_string(record, '$.device.mobile_marketing_name')
           WHEN 'IOS' THEN json_extract_string(record, '$.device.mobile_model_name') END AS device,
         json_extract_string(record, '$.device.operating_system_version') AS os_version
  FROM ana_events
  WHERE event_name IN ('first_open', 'first_event') AND user_id IS NOT NULL
  UNION ALL
  SELECT user_id, struct_pack(t := event_ts, f := source_file, m := coalesce(member, ''), i := record_index),
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM sub_events
  WHERE event_name IN ('first_open', 'first_event') AND user_id IS NOT NULL
),
created AS (
  SELECT user_id, arg_min(struct_pack(city, region, country, os, app_version, install_date, device, os_version), o) AS a,
         min(o) AS o
  FROM creations GROUP BY user_id
),
writes AS (
  SELECT user_id, struct_pack(t := event_ts, f := source_file, m := coalesce(member, ''), i := record_index) AS o,
         event_name, vendor_product_id, profile_total_revenue_usd, cancellation_reason
  FROM all_events
  WHERE user_id IS NOT NULL AND event_name IN ('subscription_started', 'non_subscription_purchase',
        'subscription_renewed', 'subscription_cancelled', 'subscription_expired')
),
last_writes AS (
  SELECT user_id,
    arg_max_null(struct_pack(o := o, v := CASE event_name WHEN 'subscription_cancelled' THEN 'Cancelled'
                       WHEN 'subscription_expired' THEN 'Expired' ELSE vendor_product_id END), o)
      FILTER (WHERE event_name IN ('subscription_started', 'non_subscription_purchase',
                                   'subscription_cancelled', 'subscription_expired')) AS s,
    arg_max_null(struct_pack(o := o, v := profile_total_revenue_usd), o)
      FILTER (WHERE event_name IN ('subscription_started', 'non_subscription_purchase', 'subscription_renewed')) AS r,
    arg_max_null(struct_pack(o := o, v := cancellation_reason), o)
      FILTER (WHERE event_name = 'subscription_cancelled') AS c
  FROM writes GROUP BY user_id
),
profiles AS (
  SELECT c.user_id, c.a.city AS city, c.a.region AS region, c.a.country AS country, c.a.os AS os,
         c.a.app_version AS app_version, c.a.install_date AS install_date, c.a.device AS device,
         c.a.os_version AS os_version,
         CASE WHEN w.r.o.t >= date_trunc('minute', c.o.t) THEN w.r.v END AS profile_total_revenue_usd,
         CASE WHEN w.c.o.t >= date_trunc('minute', c.o.t) THEN w.c.v END AS cancellation_reason,
         CASE WHEN w.s.o.t >= date_trunc('minute', c.o.t) THEN w.s.v END AS state,
         c.o.t AS created_at
  FROM created c LEFT JOIN last_writes w USING (user_id)
)
"""

SUBSCRIPTION_STATE_SUMMARY = VALID_EVENTS + PROFILES + """
SELECT state, count(*) AS profiles, CAST(sum(profile_total_revenue_usd) AS DECIMAL(38, 9)) AS total_revenue,
       count(*) FILTER (WHERE profile_total_revenue_usd IS NULL) AS null_revenue
FROM profiles GROUP BY state
"""

BUILD_PROFILES = VALID_EVENTS + PROFILES + """
SELECT user_id, city, region, country, os, app_version, install_date, device, os_version,
       profile_total_revenue_usd, cancellation_reason, state
FROM profiles
"""

PROFILES_BY_COUNTRY_PLATFORM = VALID_EVENTS + PROFILES + """
SELECT country, os, count(*) AS profiles,
       count(*) FILTER (WHERE state IS NOT NULL AND state NOT IN ('Cancelled', 'Expired')) AS subscribers,
       CAST(sum(profile_total_revenue_usd) AS DECIMAL(38, 9)) AS total_revenue
FROM profiles GROUP BY country, os
"""

NORMALIZE_SUBSCRIPTION_ROWS = VALID_EVENTS + """
SELECT source, source_file, member, record_index, user_id, event_name, event_datetime, proceeds_usd,
       profile_total_revenue_usd, cancellation_reason, vendor_product_id,
       CAST(NULL AS VARCHAR) AS event_parameters, event_ts
FROM sub_events
"""

QUARANTINE_SUBSCRIPTION_ROWS = VALID_EVENTS + """
SELECT source_file, record_index,
       to_json(struct_pack(user_id, profile_id, "Event_Name", event_datetime, proceeds_usd,
                           profile_total_revenue_usd, cancellation_reason, vendor_product_id)) AS row,
       error
FROM sub_flagged WHERE error IS NOT NULL
"""

QUARANTINE_ANALYTICS_RECORDS = VALID_EVENTS + """
SELECT source_file, member, record_index, CAST(NULL AS VARCHAR) AS row, error
FROM ana_flagged WHERE error IS NOT NULL
"""

PARSE_SUBSCRIPTION_TIMES = VALID_EVENTS + """
SELECT DISTINCT event_datetime, CAST(epoch(ts) AS BIGINT) AS epoch_seconds
FROM sub_checked WHERE event_datetime IS NOT NULL
"""

PARSE_MONEY_AMOUNTS = """
SELECT DISTINCT amount_text,
       CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+(\\.[0-9]{1,9})?')
            THEN TRY_CAST(amount_text AS DECIMAL(38, 9)) END AS amount
FROM (SELECT proceeds_usd AS amount_text FROM subscription_rows
      UNION ALL SELECT profile_total_revenue_usd FROM subscription_rows)
WHERE amount_text IS NOT NULL
"""

PARSE_ANALYTICS_TIMES = VALID_EVENTS + """
SELECT DISTINCT source_file, member, record_index, micros AS event_micros, make_timestamp(micros) AS event_ts
FROM ana_checked
"""

DISPATCH_PROFILE_EVENTS = VALID_EVENTS + """
SELECT source, source_file, member, record_index, user_id, event_name, action,
       CASE action WHEN 'purchase' THEN vendor_product_id WHEN 'cancel' THEN 'Cancelled'
                   WHEN 'expire' THEN 'Expired' END AS new_state,
       CASE WHEN action IN ('purchase', 'renew') THEN profile_total_revenue_usd END AS new_revenue,
       CASE WHEN action = 'cancel' THEN cancellation_reason END AS new_reason,
       coalesce(action IN ('purchase', 'cancel', 'expire'), false) AS writes_state,
       coalesce(action IN ('purchase', 'renew'), false) AS writes_revenue,
       coalesce(action = 'cancel', false) AS writes_reason
FROM (SELECT *, CASE WHEN event_name IN ('first_open', 'first_event') THEN 'create'
                     WHEN event_name IN ('subscription_started', 'non_subscription_purchase') THEN 'purchase'
                     WHEN event_name = 'subscription_renewed' THEN 'renew'
                     WHEN event_name = 'subscription_cancelled' THEN 'cancel'
                     WHEN event_name = 'subscription_expired' THEN 'expire' END AS action
      FROM all_events)
"""

UNHANDLED_PROFILE_EVENTS = VALID_EVENTS + """
SELECT event_name, count(*) AS events FROM all_events
WHERE event_name IS NULL OR event_name NOT IN ('first_open', 'first_event', 'subscription_started',
      'non_subscription_purchase', 'subscription_renewed', 'subscription_cancelled', 'subscription_expired')
GROUP BY event_name
"""

DAILY_ACTIVE_USERS = VALID_EVENTS + """
SELECT CAST(event_ts AS DATE) AS event_date, count(DISTINCT user_id) AS active_users, count(*) AS events,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM ana_events GROUP BY 1
"""

DAILY_EVENT_COUNTS = VALID_EVENTS + """
SELECT CAST(event_ts AS DATE) AS event_date, source, event_name, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM all_events GROUP BY 1, 2, 3
"""

REVENUE_BY_PRODUCT_DAILY = VALID_EVENTS + """
SELECT CAST(event_ts AS DATE) AS event_date, vendor_product_id, count(*) AS purchases,
       CAST(sum(proceeds_usd) AS DECIMAL(38, 9)) AS proceeds, count(DISTINCT user_id) AS users
FROM sub_events
WHERE event_name IN ('subscription_started', 'subscription_renewed', 'non_subscription_purchase')
GROUP BY 1, 2
"""

CANCELLATION_REASON_COUNTS = VALID_EVENTS + """
SELECT cancellation_reason, count(*) AS cancellations, count(DISTINCT user_id) AS users
FROM sub_events WHERE event_name = 'subscription_cancelled' GROUP BY 1
"""

INSTALL_COHORT_RETENTION = VALID_EVENTS + PROFILES + """,
cohorts AS (SELECT user_id, CAST(created_at AS DATE) AS cohort_date FROM profiles),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY 1),
active AS (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS d FROM ana_events WHERE user_id IS NOT NULL)
SELECT c.cohort_date, CAST(date_diff('day', c.cohort_date, a.d) AS INTEGER) AS day_n, s.cohort_users,
       count(*) AS active_users
FROM cohorts c JOIN active a USING (user_id) JOIN sizes s USING (cohort_date)
WHERE date_diff('day', c.cohort_date, a.d) BETWEEN 0 AND 30
GROUP BY 1, 2, 3
"""

TIME_TO_FIRST_PURCHASE = VALID_EVENTS + PROFILES + """
SELECT p.user_id, p.created_at, min(e.event_ts) AS first_purchase_at,
       CAST(floor((epoch_us(min(e.event_ts)) - epoch_us(p.created_at)) / 1000000.0) AS BIGINT) AS seconds
FROM profiles p JOIN sub_events e ON e.user_id = p.user_id
WHERE e.event_name IN ('subscription_started', 'non_subscription_purchase')
  AND e.event_ts >= date_trunc('minute', p.created_at)
GROUP BY p.user_id, p.created_at
"""

TRIAL_CONVERSION = VALID_EVENTS + """,
trials AS (
  SELECT user_id, vendor_product_id, min(event_ts) AS trial_ts FROM sub_events
  WHERE event_name = 'trial_started' AND user_id IS NOT NULL GROUP BY 1, 2
)
SELECT t.vendor_product_id, count(*) AS trial_users,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM sub_events s WHERE s.event_name = 'subscription_started' AND s.user_id = t.user_id
           AND s.vendor_product_id IS NOT DISTINCT FROM t.vendor_product_id
           AND s.event_ts BETWEEN t.trial_ts AND t.trial_ts + INTERVAL 604800 SECOND)) AS converted_users
FROM trials t GROUP BY 1
"""

TOP_USERS_BY_EVENTS = VALID_EVENTS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, user_id, count(*) AS events
FROM ana_events WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY events DESC, user_id LIMIT 100
"""

APP_VERSION_ADOPTION = VALID_EVENTS + """
SELECT CAST(event_ts AS DATE) AS event_date, json_extract_string(record, '$.app_info.version') AS app_version,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM ana_events GROUP BY 1, 2
"""

ORPHAN_EVENTS_BY_SOURCE = VALID_EVENTS + PROFILES + """
SELECT e.source, count(*) AS events,
       count(*) FILTER (WHERE p.user_id IS NULL) AS orphan_events,
       count(DISTINCT e.user_id) FILTER (WHERE p.user_id IS NULL) AS orphan_users
FROM all_events e LEFT JOIN profiles p ON p.user_id = e.user_id
GROUP BY 1
"""

PROFILE_REVENUE_RECONCILIATION = VALID_EVENTS + PROFILES + """
SELECT p.user_id, p.profile_total_revenue_usd, count(*) AS purchases,
       CAST(sum(e.proceeds_usd) AS DECIMAL(38, 9)) AS proceeds_sum
FROM profiles p JOIN sub_events e ON e.user_id = p.user_id
WHERE e.event_name IN ('subscription_started', 'subscription_renewed', 'non_subscription_purchase')
GROUP BY 1, 2
"""

FILE_INGEST_AUDIT = VALID_EVENTS + """
SELECT source_file, source, count(*) AS records, count(*) FILTER (WHERE error IS NULL) AS valid,
       count(*) FILTER (WHERE error IS NOT NULL) AS rejected, min(ts) FILTER (WHERE error IS NULL) AS min_event_ts,
       max(ts) FILTER (WHERE error IS NULL) AS max_event_ts
FROM (SELECT source_file, 'subscription' AS source, error, CAST(ts AS TIMESTAMP) AS ts FROM sub_flagged
      UNION ALL
      SELECT source_file, 'analytics', error, make_timestamp(micros) FROM ana_flagged)
GROUP BY 1, 2
"""

ERROR_SUMMARY_BY_CODE = VALID_EVENTS + """
SELECT source, error, count(*) AS errors, count(DISTINCT source_file) AS files
FROM (SELECT 'subscription' AS source, source_file, error FROM sub_flagged WHERE error IS NOT NULL
      UNION ALL SELECT 'analytics', source_file, error FROM ana_flagged WHERE error IS NOT NULL)
GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT = VALID_EVENTS + """,
latest AS (SELECT source_file, max(event_ts) AS latest FROM all_events GROUP BY 1)
SELECT e.source, CAST(e.event_ts AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(e.event_ts) < epoch_us(l.latest) - 86400000000) AS late_events
FROM all_events e JOIN latest l USING (source_file)
GROUP BY 1, 2
"""

# Billing events of users matched by their own user_id, latest per user (for the snapshot updates).
_STORED_LATEST = VALID_EVENTS + """,
stored AS (
  SELECT raw_user_id AS user_id, event_name, vendor_product_id, profile_total_revenue_usd, cancellation_reason,
         struct_pack(t := event_ts, f := source_file, i := record_index) AS o
  FROM sub_events WHERE raw_user_id IS NOT NULL
),
latest AS (
  SELECT user_id, event_name, arg_max_null(struct_pack(o := o, p := vendor_product_id, r := profile_total_revenue_usd,
                                                   c := cancellation_reason), o) AS last
  FROM stored GROUP BY user_id, event_name
)
"""

APPLY_PURCHASES = VALID_EVENTS + """,
stored AS (
  SELECT raw_user_id AS user_id, vendor_product_id, profile_total_revenue_usd,
         struct_pack(t := event_ts, f := source_file, i := record_index) AS o
  FROM sub_events WHERE raw_user_id IS NOT NULL
    AND event_name IN ('subscription_started', 'non_subscription_purchase')
),
latest AS (
  SELECT user_id, arg_max_null(struct_pack(o := o, p := vendor_product_id, r := profile_total_revenue_usd), o) AS last
  FROM stored GROUP BY user_id
)
SELECT l.user_id, l.last.p AS state, l.last.r AS profile_total_revenue_usd
FROM latest l JOIN profile_snapshot s USING (user_id) WHERE l.last.o.t > s.updated_at
"""

APPLY_EXPIRATIONS = _STORED_LATEST + """
SELECT l.user_id, 'Expired' AS state
FROM latest l JOIN profile_snapshot s USING (user_id)
WHERE l.event_name = 'subscription_expired' AND l.last.o.t > s.updated_at
"""

APPLY_CANCELLATIONS = _STORED_LATEST + """
SELECT l.user_id, 'Cancelled' AS state
FROM latest l JOIN profile_snapshot s USING (user_id)
WHERE l.event_name = 'subscription_cancelled' AND l.last.o.t > s.updated_at
"""

APPLY_RENEWALS = _STORED_LATEST + """
SELECT l.user_id, l.last.r AS profile_total_revenue_usd, s.state
FROM latest l JOIN profile_snapshot s USING (user_id)
WHERE l.event_name = 'subscription_renewed' AND l.last.o.t > s.updated_at
"""

APPLY_CANCELLATION_REASONS = _STORED_LATEST + """
SELECT l.user_id, l.last.c AS cancellation_reason
FROM latest l JOIN profile_snapshot s USING (user_id)
WHERE l.event_name = 'subscription_cancelled' AND l.last.o.t > s.updated_at
"""

INSERT_PROFILES = VALID_EVENTS + PROFILES.replace(
    "  UNION ALL\n  SELECT user_id, struct_pack(t := event_ts, f := source_file, m := coalesce(member, ''), i := record_index),\n"
    "         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL\n  FROM sub_events\n"
    "  WHERE event_name IN ('first_open', 'first_event') AND user_id IS NOT NULL\n", "") + """
SELECT c.user_id, c.a.city AS city, c.a.region AS region, c.a.country AS country, c.a.os AS os,
       c.a.app_version AS app_version, c.a.install_date AS install_date, c.a.device AS device,
       c.a.os_version AS os_version, CAST(NULL AS DECIMAL(38, 9)) AS profile_total_revenue_usd,
       CAST(NULL AS VARCHAR) AS cancellation_reason, CAST(NULL AS VARCHAR) AS state
FROM created c WHERE c.user_id NOT IN (SELECT user_id FROM profile_snapshot)
"""

SESSIONIZE_EVENTS = VALID_EVENTS + """,
ordered AS (
  SELECT user_id, event_ts,
         CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) IS NULL
                OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)) > 1800000000
              THEN 1 ELSE 0 END AS start
  FROM ana_events WHERE user_id IS NOT NULL
),
numbered AS (
  SELECT user_id, event_ts,
         sum(start) OVER (PARTITION BY user_id ORDER BY event_ts, start DESC ROWS UNBOUNDED PRECEDING) AS session_index
  FROM ordered
)
SELECT user_id, CAST(session_index AS BIGINT) AS session_index, min(event_ts) AS session_start,
       max(event_ts) AS session_end, count(*) AS events
FROM numbered GROUP BY 1, 2
"""

INCREMENTAL_PROFILE_BUILD = BUILD_PROFILES
STREAM_SESSIONS = SESSIONIZE_EVENTS

STREAM_EVENT_COUNTS_HOURLY = VALID_EVENTS + """
SELECT date_trunc('hour', event_ts) AS window_start, event_name, count(*) AS events
FROM ana_events GROUP BY 1, 2
"""

STREAM_DEDUPE_MESSAGES = """
SELECT DISTINCT message_id, publish_time, data FROM trigger_messages
"""

# Versions of each profile, from its creation (created) and writes, ordered by o, whose time is o.t.
PROFILE_VERSIONS = """,
steps AS (
  SELECT w.user_id, w.o, false AS creates, w.o > c.o AS later,
    CASE WHEN event_name <> 'subscription_renewed' THEN struct_pack(v := CASE event_name
      WHEN 'subscription_cancelled' THEN 'Cancelled' WHEN 'subscription_expired' THEN 'Expired'
      ELSE vendor_product_id END) END AS s,
    CASE WHEN event_name NOT IN ('subscription_cancelled', 'subscription_expired')
      THEN struct_pack(v := profile_total_revenue_usd) END AS r,
    CASE WHEN event_name = 'subscription_cancelled' THEN struct_pack(v := cancellation_reason) END AS c
  FROM writes w JOIN created c USING (user_id) WHERE w.o.t >= date_trunc('minute', c.o.t)
  UNION ALL
  SELECT user_id, o, true, false, NULL, NULL, NULL FROM created
),
running AS (
  SELECT user_id, o, creates, later,
    (last_value(s IGNORE NULLS) OVER w).v AS state,
    (last_value(r IGNORE NULLS) OVER w).v AS profile_total_revenue_usd,
    (last_value(c IGNORE NULLS) OVER w).v AS cancellation_reason
  FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY o, creates ROWS UNBOUNDED PRECEDING)
),
compared AS (
  SELECT *, hash(state, profile_total_revenue_usd, cancellation_reason) AS now,
    lag(hash(state, profile_total_revenue_usd, cancellation_reason)) OVER (PARTITION BY user_id ORDER BY o, creates) AS before
  FROM running
),
versions AS (
  SELECT user_id, row_number() OVER w AS version, o.t AS valid_from, lead(o.t) OVER w AS valid_to,
    state, profile_total_revenue_usd, cancellation_reason
  FROM compared WHERE creates OR later AND now <> before
  WINDOW w AS (PARTITION BY user_id ORDER BY o, creates)
)
"""

PROFILE_STATE_HISTORY = VALID_EVENTS + PROFILES + PROFILE_VERSIONS + "SELECT * FROM versions"

STORED_PROFILE_STATE_HISTORY = """
WITH created AS (
  SELECT user_id, min(struct_pack(t := event_ts, i := event_id)) AS o FROM stored_events
  WHERE user_id IS NOT NULL AND event_name IN ('first_open', 'first_event') GROUP BY 1
),
writes AS (
  SELECT *, struct_pack(t := event_ts, i := event_id) AS o FROM stored_events
  WHERE event_name IN ('subscription_started', 'non_subscription_purchase',
        'subscription_renewed', 'subscription_cancelled', 'subscription_expired')
)
""" + PROFILE_VERSIONS + "SELECT * FROM versions"

PROFILE_STATE_DAILY = VALID_EVENTS + PROFILES + PROFILE_VERSIONS + """,
days AS (SELECT DISTINCT CAST(valid_from AS DATE) AS day FROM versions),
ends AS (
  SELECT d.day, v.user_id, v.state FROM days d JOIN versions v
    ON v.valid_from < d.day + INTERVAL 1 DAY AND (v.valid_to IS NULL OR v.valid_to >= d.day + INTERVAL 1 DAY)
),
starts AS (
  SELECT d.day, v.user_id, v.state FROM days d JOIN versions v
    ON v.valid_from < d.day AND (v.valid_to IS NULL OR v.valid_to >= d.day)
),
moves AS (
  SELECT e.day, e.state, s.state AS before, s.user_id IS NOT NULL AS existed
  FROM ends e LEFT JOIN starts s USING (day, user_id)
  WHERE s.user_id IS NULL OR e.state IS DISTINCT FROM s.state
),
changed AS (
  SELECT day, state, 1 AS entered, 0 AS departed FROM moves
  UNION ALL SELECT day, before, 0, 1 FROM moves WHERE existed
),
counts AS (SELECT day, state, sum(entered)::BIGINT AS entered, sum(departed)::BIGINT AS departed FROM changed GROUP BY 1, 2)
SELECT c.day, c.state, (SELECT count(*) FROM ends e WHERE e.day = c.day AND e.state IS NOT DISTINCT FROM c.state) AS closing,
  c.entered, c.departed
FROM counts c
"""

PARTITION_EVENT_TABLE = """
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, * FROM stored_events
"""

COHORT_LIFETIME_VALUE = VALID_EVENTS + PROFILES + """,
purchases AS (
  SELECT DISTINCT user_id, event_name, event_datetime, event_ts, proceeds_usd, profile_total_revenue_usd,
    cancellation_reason, vendor_product_id
  FROM sub_events WHERE event_name IN ('subscription_started', 'subscription_renewed', 'non_subscription_purchase')
),
members AS (SELECT user_id, CAST(created_at AS DATE) AS cohort_date, country FROM profiles),
grid AS (
  SELECT m.*, n::INTEGER AS day_n FROM members m, range(31) r(n)
  WHERE m.cohort_date + n::INTEGER <= (SELECT max(CAST(event_ts AS DATE)) FROM sub_events)
),
spent AS (
  SELECT g.cohort_date, g.country, g.day_n, g.user_id, count(p.event_ts) AS bought, sum(p.proceeds_usd) AS revenue
  FROM grid g LEFT JOIN purchases p
    ON p.user_id = g.user_id AND CAST(p.event_ts AS DATE) BETWEEN g.cohort_date AND g.cohort_date + g.day_n
  GROUP BY ALL
)
SELECT cohort_date, country, day_n, count(*) AS profiles, count(*) FILTER (WHERE bought > 0) AS payers,
  coalesce(sum(revenue), 0) AS revenue
FROM spent GROUP BY 1, 2, 3
"""

SCREEN_BEFORE_PURCHASE = VALID_EVENTS + """,
purchases AS (
  SELECT DISTINCT user_id, event_name, event_ts, proceeds_usd, profile_total_revenue_usd, cancellation_reason, vendor_product_id
  FROM sub_events WHERE event_name IN ('subscription_started', 'non_subscription_purchase') AND user_id IS NOT NULL
),
params AS (
  SELECT CASE WHEN json_type(jr, '$.user_id') = 'VARCHAR' THEN json_extract_string(jr, '$.user_id') END AS user_id,
    make_timestamp(micros) AS event_ts, unnest(json_extract(jr, '$.event_params[*]')) AS p
  FROM ana_valid
),
views AS (
  SELECT user_id, event_ts, min(json_extract_string(p, '$.value.string_value')) AS screen FROM params
  WHERE user_id IS NOT NULL AND json_extract_string(p, '$.key') = 'screen_name' AND json_type(p, '$.value.string_value') = 'VARCHAR'
  GROUP BY 1, 2
),
bought AS (SELECT *, event_ts + INTERVAL 60 SECONDS AS until FROM purchases)
SELECT vendor_product_id, screen, count(*) AS purchases, CAST(sum(proceeds_usd) AS DECIMAL(38, 9)) AS proceeds
FROM bought b ASOF LEFT JOIN views v ON b.user_id = v.user_id AND b.until > v.event_ts
GROUP BY 1, 2
"""

SUBSCRIPTION_RENEWAL_CURVE = """
WITH life AS (
  SELECT user_id, vendor_product_id AS product, event_name, row_number() OVER (ORDER BY event_ts, event_id) AS place FROM stored_events
  WHERE user_id IS NOT NULL AND event_name IN ('subscription_started', 'subscription_renewed', 'subscription_expired')
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE event_name = 'subscription_started') OVER (PARTITION BY user_id, product ORDER BY place) AS number FROM life
),
grouped AS (
  SELECT user_id, product, number, count(*) FILTER (WHERE event_name = 'subscription_renewed') AS renewals,
    coalesce(max(place) FILTER (WHERE event_name = 'subscription_expired') > max(place) FILTER (WHERE event_name <> 'subscription_expired'), false) AS expired
  FROM numbered WHERE number > 0 GROUP BY 1, 2, 3
),
subs AS (SELECT *, expired OR lead(number) OVER (PARTITION BY user_id, product ORDER BY number) IS NOT NULL AS ended FROM grouped),
steps AS (SELECT product, unnest(range(max(renewals) + 1)) AS n FROM subs GROUP BY 1)
SELECT s.product AS vendor_product_id, s.n AS renewals, count(*) AS reached,
  count(*) FILTER (WHERE b.renewals = s.n AND ended) AS ended, count(*) FILTER (WHERE b.renewals = s.n AND NOT ended) AS still_open
FROM steps s JOIN subs b ON b.product IS NOT DISTINCT FROM s.product AND b.renewals >= s.n GROUP BY 1, 2
"""

# Who every valid event belongs to. Ids of rows that are no valid events count as evidence too.
RESOLVE_EVENT_USERS = VALID_EVENTS + """,
ana_ids AS (
  SELECT CASE WHEN json_type(jr, '$.user_id') = 'VARCHAR' THEN json_extract_string(jr, '$.user_id') END AS own,
    CASE WHEN json_type(jr, '$.user_pseudo_id') = 'VARCHAR' THEN json_extract_string(jr, '$.user_pseudo_id') END AS second
  FROM ana_json WHERE json_type(jr) = 'OBJECT'
),
profile_owners AS (
  SELECT profile_id AS second, min(user_id) AS owner FROM subscription_rows WHERE profile_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) = 1
),
device_owners AS (SELECT second, min(own) AS owner FROM ana_ids WHERE second IS NOT NULL GROUP BY 1 HAVING count(DISTINCT own) = 1),
events AS (
  SELECT 'subscription' AS source, source_file, NULL::VARCHAR AS member, record_index, "Event_Name" AS event_name, ts::TIMESTAMP AS event_ts,
    user_id AS own, owner, 'profile_id' AS kind
  FROM sub_flagged LEFT JOIN profile_owners ON profile_id = second WHERE error IS NULL
  UNION ALL
  SELECT 'analytics', source_file, member, record_index,
    CASE WHEN json_type(jr, '$.event_name') = 'VARCHAR' THEN json_extract_string(jr, '$.event_name') END, make_timestamp(micros),
    CASE WHEN json_type(jr, '$.user_id') = 'VARCHAR' THEN json_extract_string(jr, '$.user_id') END, owner, 'user_pseudo_id'
  FROM ana_valid LEFT JOIN device_owners
    ON second = CASE WHEN json_type(jr, '$.user_pseudo_id') = 'VARCHAR' THEN json_extract_string(jr, '$.user_pseudo_id') END
)
SELECT source, source_file, member, record_index, event_name, event_ts, coalesce(own, owner) AS user_id,
  CASE WHEN own IS NOT NULL THEN 'user_id' WHEN owner IS NOT NULL THEN kind END AS found_by
FROM events
"""
