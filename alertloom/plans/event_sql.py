"""Plain SQL statements of the event-level and window queries, for checking them independently.

Each constant is standard SQL (DuckDB dialect) over the input tables
registered as views under their names (``telemetry``, ``event_rules``,
``window_rules``). They restate what a query returns in the simplest way,
row by row, without the Spark plans' partial aggregates and panes, so the
test suite can compare the two.
"""

# Valid, deduplicated events: occurred_at set, the payload one JSON object,
# and for a repeated event_id the copy that arrived first (then the
# smallest payload text).
EVENTS = """
WITH valid AS (
  SELECT * FROM telemetry
  WHERE occurred_at IS NOT NULL AND payload IS NOT NULL AND json_valid(payload)
    AND json_type(payload::JSON) = 'OBJECT'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, payload) AS rn FROM valid
), events AS (
  SELECT event_id, topic, source, occurred_at, arrived_at, payload FROM ranked WHERE rn = 1
)
"""

# Text of attribute k: the JSON string, or the JSON text of other values; '' when missing or null.
_TEXT = "coalesce(json_extract_string(payload, '$.\"{k}\"'), '')"

# Number of attribute k: the text, stripped of characters up to U+0020 at both ends, read as a
# decimal literal or NaN/Infinity spelling; anything else, missing and null give 0.
_NUMBER = """coalesce(CASE WHEN regexp_full_match(
    regexp_replace(json_extract_string(payload, '$."{k}"'), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
    '(NaN|[+-]?Infinity|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
  THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$."{k}"'),
    '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) ELSE 0 END, 0)"""


def text_of(key: str) -> str:
    return _TEXT.format(k=key)


def number_of(key: str) -> str:
    return _NUMBER.format(k=key)


TOPIC_COUNTS = EVENTS + "SELECT topic, count(*) AS events FROM events GROUP BY topic"

TOPIC_GATE = EVENTS + """
SELECT event_id, topic, occurred_at FROM events
WHERE topic IN (SELECT topic FROM event_rules WHERE active
                UNION SELECT topic FROM window_rules WHERE active)
"""

ATTR_TEXT_REGION = EVENTS + f"SELECT event_id, {text_of('region')} AS value FROM events"

ATTR_HAS_FAILED = EVENTS + """
SELECT event_id, list_contains(json_keys(payload), 'failed') AS present FROM events
"""

ATTR_NUMBER_DURATION = EVENTS + f"SELECT event_id, {number_of('duration_ms')} AS value FROM events"

GROUP_BY_REGION_SERVICE = EVENTS + f"""
SELECT {text_of('region')} AS region, {text_of('service')} AS service, count(*) AS events
FROM events WHERE topic = 'payments' GROUP BY ALL
"""

ORDERS_PER_HOUR = EVENTS + """
SELECT time_bucket(INTERVAL 1 HOUR, occurred_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_from,
       count(*) AS events
FROM events WHERE topic = 'orders' GROUP BY ALL
"""

PAYMENTS_PER_HOUR_COUNT = EVENTS + f"""
SELECT time_bucket(INTERVAL 1 HOUR, occurred_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_from,
       {text_of('region')} AS region, {text_of('service')} AS service, count(*)::DOUBLE AS value
FROM events WHERE topic = 'payments' GROUP BY ALL
"""

PAYMENTS_PER_HOUR_SUM_AMOUNT = EVENTS + f"""
SELECT time_bucket(INTERVAL 1 HOUR, occurred_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_from,
       {text_of('region')} AS region, {text_of('service')} AS service, sum({number_of('amount')}) AS value
FROM events WHERE topic = 'payments' GROUP BY ALL
"""

PAYMENTS_PER_HOUR_FAILED_SHARE = EVENTS + f"""
SELECT time_bucket(INTERVAL 1 HOUR, occurred_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_from,
       {text_of('region')} AS region, {text_of('service')} AS service,
       count(*) FILTER (WHERE {number_of('failed')} <> 0 OR isnan({number_of('failed')})) * 100.0 / count(*) AS value
FROM events WHERE topic = 'payments' GROUP BY ALL
"""

LAST_ARRIVALS_PER_TOPIC = EVENTS + """
SELECT event_id, topic, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY arrived_at DESC, event_id DESC) AS rn FROM events)
WHERE rn <= 10000
"""

SLOW_PAYMENTS = EVENTS + f"""
SELECT event_id, occurred_at FROM events
WHERE topic = (SELECT topic FROM event_rules WHERE id = 'ed-slow-payment')
  AND {number_of('duration_ms')} > 3000
"""

# Rows failing validation, per reason and topic.
QUARANTINE_BY_REASON = """
WITH checked AS (
  SELECT *, CASE WHEN occurred_at IS NULL THEN 'missing occurred_at'
                 WHEN payload IS NULL THEN 'missing payload'
                 WHEN NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' END,
                                   false)
                   THEN 'payload is not one JSON object' END AS reason
  FROM telemetry
)
SELECT reason, topic, count(*) AS rows, count(DISTINCT event_id) AS event_ids,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""

# Number of the attribute named by a column (the rule's fact field), as in number_of.
_NUMBER_BY_COLUMN = """coalesce(CASE WHEN regexp_full_match(
    regexp_replace(json_extract_string(e.payload, '$."' || r.fact_field || '"'), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
    '(NaN|[+-]?Infinity|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
  THEN TRY_CAST(regexp_replace(json_extract_string(e.payload, '$."' || r.fact_field || '"'),
    '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) ELSE 0 END, 0)"""

# Every active window rule at every 10-second tick t: events of its topic with
# t - window <= occurred_at < t, grouped by the text of its dimensions, the
# function over the fact (missing reads 0, NaN wins in MIN and MAX), compared
# with the threshold (NaN never breaches). Each event is fanned out to the
# ticks whose window holds it.
def _window_groups(arrived_only: bool) -> str:
    """The breaching groups; with ``arrived_only`` an event counts at a tick only once it arrived."""
    arrived = "WHERE m * 10000000 >= epoch_us(arrived_at)" if arrived_only else ""
    return EVENTS + f"""
, rules AS (SELECT * FROM window_rules WHERE active)
, hits AS (
  SELECT r.id AS detector_id, r.topic, r.function, r.operator, r.threshold, r.window_seconds,
         list_transform(coalesce(r.dimensions, []),
                        lambda d: coalesce(json_extract_string(e.payload, '$."' || d || '"'), '')) AS dimension_values,
         CASE WHEN r.function = 'COUNT' OR r.fact_field IS NULL THEN 0::DOUBLE ELSE {_NUMBER_BY_COLUMN} END AS x,
         e.arrived_at,
         unnest(range(epoch_us(e.occurred_at) // 10000000 + 1,
                      (epoch_us(e.occurred_at) + r.window_seconds * 1000000) // 10000000 + 1)) AS m
  FROM events e JOIN rules r ON e.topic = r.topic
), counted AS (
  SELECT * FROM hits {arrived}
), groups AS (
  SELECT detector_id, m, dimension_values, any_value(topic) AS topic, any_value(function) AS function,
         any_value(operator) AS operator, any_value(threshold) AS threshold,
         any_value(window_seconds) AS window_seconds, count(*) AS sample_size, sum(x) AS s,
         min(x) FILTER (WHERE NOT isnan(x)) AS mn, max(x) FILTER (WHERE NOT isnan(x)) AS mx,
         count(*) FILTER (WHERE x <> 0 OR isnan(x)) AS nz, count(*) FILTER (WHERE isnan(x)) AS nans
  FROM counted GROUP BY detector_id, m, dimension_values
), valued AS (
  SELECT *, CASE function WHEN 'COUNT' THEN sample_size::DOUBLE WHEN 'SUM' THEN s
                          WHEN 'AVERAGE' THEN s / sample_size
                          WHEN 'MIN' THEN CASE WHEN nans > 0 THEN 'NaN'::DOUBLE ELSE mn END
                          WHEN 'MAX' THEN CASE WHEN nans > 0 THEN 'NaN'::DOUBLE ELSE mx END
                          WHEN 'PERCENTAGE' THEN nz * 100.0 / sample_size END AS value
  FROM groups
), breaching AS (
  SELECT * FROM valued
  WHERE NOT isnan(value) AND CASE operator WHEN 'GREATER_THAN' THEN value > threshold
                                           WHEN 'GREATER_OR_EQUAL' THEN value >= threshold
                                           WHEN 'LESS_THAN' THEN value < threshold
                                           WHEN 'LESS_OR_EQUAL' THEN value <= threshold END
)
"""


_WINDOW_GROUPS = _window_groups(False)

WINDOW_BREACHES_EVERY_TICK = _WINDOW_GROUPS + """
SELECT detector_id, make_timestamp(m * 10000000) AS raised_at, dimension_values, value, sample_size
FROM breaching
"""

# One tick only: 2026-02-15T12:00:00Z is tick 177115680.
WINDOW_BREACHES_AT_NOON_FEB_15 = _WINDOW_GROUPS + """
SELECT detector_id, dimension_values,
       CASE WHEN len(dimension_values) > 0 THEN array_to_string(dimension_values, '/') ELSE topic END AS source,
       CASE WHEN isnan(value) OR isinf(value) THEN value ELSE floor(value * 100 + 0.5) / 100 END AS observed,
       sample_size, make_timestamp(m * 10000000 - window_seconds * 1000000) AS window_from,
       make_timestamp(m * 10000000) AS window_to
FROM breaching WHERE m = 177115680
"""


# Breaches of rules using one operator, with the unrounded value.
def _by_operator(op: str) -> str:
    return _WINDOW_GROUPS + f"""
SELECT detector_id, make_timestamp(m * 10000000) AS raised_at, dimension_values, value
FROM breaching WHERE operator = '{op}'
"""


WINDOW_BREACHES_GREATER_THAN = _by_operator("GREATER_THAN")
WINDOW_BREACHES_GREATER_OR_EQUAL = _by_operator("GREATER_OR_EQUAL")
WINDOW_BREACHES_LESS_THAN = _by_operator("LESS_THAN")
WINDOW_BREACHES_LESS_OR_EQUAL = _by_operator("LESS_OR_EQUAL")

# Evidence of every breach: rounded value, group label and window bounds as UTC text.
WINDOW_BREACHES_ROUNDED = _WINDOW_GROUPS + """
SELECT detector_id, make_timestamp(m * 10000000) AS raised_at, dimension_values,
       CASE WHEN isnan(value) OR isinf(value) THEN value ELSE floor(value * 100 + 0.5) / 100 END AS observed
FROM breaching
"""

WINDOW_BREACHES_LABELLED = _WINDOW_GROUPS + """
SELECT detector_id, make_timestamp(m * 10000000) AS raised_at, dimension_values,
       CASE WHEN len(dimension_values) > 0 THEN array_to_string(dimension_values, '/') ELSE topic END AS source
FROM breaching
"""

WINDOW_BREACH_BOUNDS = _WINDOW_GROUPS + """
SELECT detector_id, make_timestamp(m * 10000000) AS raised_at, dimension_values,
       make_timestamp(m * 10000000 - window_seconds * 1000000) AS window_from,
       make_timestamp(m * 10000000) AS window_to,
       strftime(make_timestamp(m * 10000000 - window_seconds * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS from_text,
       strftime(make_timestamp(m * 10000000), '%Y-%m-%dT%H:%M:%SZ') AS to_text
FROM breaching
"""

# As the backtest, but at each tick only events that had arrived by then count.
WINDOW_BREACHES_AS_ARRIVED = _window_groups(True) + """
SELECT detector_id, make_timestamp(m * 10000000) AS raised_at, dimension_values, value, sample_size
FROM breaching
"""
