"""DuckDB SQL stating what the batch reports return, as an independent check.

The SQL reads the shop tables registered as views under their own names
(``order_messages``, ``shoppers``, ...).  ``CLEANED_EVENTS_SQL`` restates the
cleaning step: the lenient payload parse (wrong-typed fields become null,
single-quoted objects are read), the strict ISO-8601 time rule and the
de-duplication of re-read offsets.  Each report's SQL is a query over it.
"""

from __future__ import annotations

# Raw rows: one per distinct message position, key and value as text.
RAW_ROWS_SQL = """
raw AS (
  SELECT topic, "partition", "offset", decode(key) AS message_key, decode(value) AS message_value,
         CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS kafka_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS _copy FROM order_messages)
  WHERE _copy = 1 AND topic IN ('orders.created', 'orders.updated', 'payments.authorized')
)"""

# JSON text the parser accepts: valid JSON, or an object written with single quotes.
_JSON_TEXT = r"""
js AS (
  SELECT *,
         CASE WHEN json_valid(message_value) THEN message_value
              WHEN json_valid(replace(message_value, '''', '"')) THEN replace(message_value, '''', '"')
              WHEN json_valid(regexp_replace(message_value, ':\s*NaN', ': "__NaN__"', 'g'))
                THEN regexp_replace(message_value, ':\s*NaN', ': "__NaN__"', 'g')
         END AS j
  FROM raw
)"""

_TEXT = "CASE WHEN json_type(j, '$.{f}') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$.{f}') END"
_NUM = (
    "CASE WHEN json_type(j, '$.{f}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.{f}') AS DOUBLE) "
    "WHEN json_extract_string(j, '$.{f}') = '__NaN__' THEN CAST('NaN' AS DOUBLE) END"
)

_FIELDS = (
    ("event_type", _TEXT),
    ("event_time_text", _TEXT.replace("{f}", "event_time")),
    ("order_id", _TEXT),
    ("customer_id", _TEXT),
    ("region", _TEXT),
    ("total_amount", _NUM),
    ("new_status", _TEXT),
    ("payment_id", _TEXT),
    ("payment_amount", _NUM.replace("{f}", "amount")),
    ("payment_method", _TEXT.replace("{f}", "method")),
)

_PARSED = (
    "parsed AS (\n  SELECT topic, \"partition\", \"offset\", message_key, message_value, kafka_timestamp,\n"
    + ",\n".join(f"    {expr.replace('{f}', name)} AS {name}" for name, expr in _FIELDS)
    + """,
    CASE WHEN json_type(j, '$.items') = 'ARRAY'
         THEN from_json(json_extract(j, '$.items'), '[{"product_id":"VARCHAR","name":"VARCHAR","price":"DOUBLE"}]') END AS items,
    j IS NULL OR json_type(j) <> 'OBJECT' AS unparsable
  FROM js
)"""
)

# Event time: ISO date-time with T (fraction cut to microseconds, no zone = UTC),
# a date alone, or a four-digit year alone; anything else is null.
_TIMED = r"""
timed AS (
  SELECT *,
    CAST(timezone('UTC', TRY_CAST(
      CASE
        WHEN regexp_full_match(event_time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN
          regexp_replace(
            CASE WHEN regexp_matches(event_time_text, '(Z|[+-]\d{2}:\d{2})$') THEN event_time_text ELSE event_time_text || 'Z' END,
            '(\.\d{6})\d+', '\1')
        WHEN regexp_full_match(event_time_text, '\d{4}-\d{2}-\d{2}') THEN event_time_text || 'T00:00:00Z'
        WHEN regexp_full_match(event_time_text, '\d{4}') THEN event_time_text || '-01-01T00:00:00Z'
      END AS TIMESTAMPTZ)) AS TIMESTAMP) AS event_time
  FROM parsed
)"""

CLEANED_EVENTS_SQL = (
    "WITH " + RAW_ROWS_SQL.strip() + ",\n" + _JSON_TEXT.strip() + ",\n" + _PARSED + ",\n" + _TIMED.strip()
    + """,
silver AS (
  SELECT * FROM timed WHERE event_type IS NOT NULL AND event_time IS NOT NULL
)
"""
)


def with_silver(body: str) -> str:
    """A report query over the ``raw``, ``timed`` (all parsed raw rows) and ``silver`` views."""
    return CLEANED_EVENTS_SQL + body


CLEANED_EVENT_COLUMNS_SQL = with_silver(
    """SELECT event_type, event_time, order_id, customer_id, region, total_amount, new_status, payment_id,
       payment_amount, payment_method, kafka_timestamp, topic, "partition", "offset" FROM silver"""
)

# Status history: order.updated rows with an order id, equal sequences
# collapsed (highest partition wins), each version ending at the next one.
HISTORY_SQL = """,
upd AS (
  SELECT order_id, new_status, event_time, topic, "partition", "offset", kafka_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, event_time, "offset"
                                 ORDER BY "partition" DESC, topic DESC, new_status DESC NULLS LAST) AS _rn
    FROM silver WHERE event_type = 'order.updated' AND order_id IS NOT NULL)
  WHERE _rn = 1
),
history AS (
  SELECT order_id, new_status, event_time, topic, "partition", "offset",
         {'event_time': event_time, 'offset': "offset"} AS __START_AT,
         lead({'event_time': event_time, 'offset': "offset"}) OVER (PARTITION BY order_id ORDER BY event_time, "offset") AS __END_AT,
         lead(event_time) OVER (PARTITION BY order_id ORDER BY event_time, "offset") AS _end_time
  FROM upd
)
"""


def with_history(body: str) -> str:
    """A report query that can also read ``upd`` and ``history``."""
    return CLEANED_EVENTS_SQL.rstrip() + HISTORY_SQL + body


_CREATED_LATEST = """,
created_latest AS (
  SELECT order_id, customer_id, region, total_amount, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, "offset" DESC) AS _rn
    FROM silver WHERE event_type = 'order.created' AND order_id IS NOT NULL)
  WHERE _rn = 1
)
"""

_SHOP = """
WITH so AS (SELECT DISTINCT * FROM shop_orders),
ol AS (SELECT DISTINCT * FROM order_lines WHERE order_id IN (SELECT order_id FROM so)),
pa AS (SELECT DISTINCT * FROM payment_auths),
assembled AS (
  SELECT o.order_id,
         coalesce(list({'product_id': l.product_id, 'name': c.product_name, 'price': l.unit_price} ORDER BY l.line_no)
                  FILTER (WHERE l.line_no IS NOT NULL), []) AS items,
         CASE WHEN count(l.unit_price) > 0 THEN
           list_reduce(list(l.unit_price * l.quantity ORDER BY l.line_no) FILTER (WHERE l.unit_price IS NOT NULL), lambda a, b: a + b)
         END AS raw_total
  FROM (SELECT DISTINCT order_id FROM so) o
  LEFT JOIN ol l ON l.order_id = o.order_id
  LEFT JOIN product_catalog c ON c.product_id = l.product_id
  GROUP BY o.order_id
)
"""

REPORT_SQL = {
    "gold_orders_by_region": with_silver(
        """SELECT region, count(*)::BIGINT AS order_count, round(sum(total_amount), 2) AS total_revenue
FROM silver WHERE event_type = 'order.created' GROUP BY region"""
    ),
    "gold_payments_by_method": with_silver(
        """SELECT payment_method, count(*)::BIGINT AS payment_count, round(sum(payment_amount), 2) AS total_amount
FROM silver WHERE event_type = 'payment.authorized' GROUP BY payment_method"""
    ),
    "gold_event_counts_by_type": with_silver(
        "SELECT event_type, count(*)::BIGINT AS event_count FROM silver GROUP BY event_type"
    ),
    "metric_orders_by_region": with_silver(
        """SELECT region, count(*)::BIGINT AS order_count, round(sum(total_amount), 2) AS total_revenue
FROM silver WHERE event_type = 'order.created' GROUP BY region"""
    ),
    "metric_payments_by_method": with_silver(
        """SELECT payment_method, count(*)::BIGINT AS payment_count, round(sum(payment_amount), 2) AS total_amount
FROM silver WHERE event_type = 'payment.authorized' GROUP BY payment_method"""
    ),
    "metric_event_counts": with_silver(
        "SELECT event_type, count(*)::BIGINT AS event_count FROM silver GROUP BY event_type"
    ),
    "metric_query": with_silver(
        """SELECT CAST(event_time AS DATE) AS event_date, event_type, count(*)::BIGINT AS events,
       count(DISTINCT order_id)::BIGINT AS orders, sum(total_amount) AS revenue, sum(payment_amount) AS paid
FROM silver GROUP BY 1, 2"""
    ),
    "metric_dimension_cube": with_silver(
        """SELECT event_type, topic, grouping(event_type) = 1 AS all_types, grouping(topic) = 1 AS all_topics,
       count(*)::BIGINT AS events, count(DISTINCT order_id)::BIGINT AS orders
FROM silver GROUP BY CUBE (event_type, topic)"""
    ),
    "daily_revenue_by_region": with_silver(
        """SELECT CAST(event_time AS DATE) AS order_date, region, count(*)::BIGINT AS order_count,
       round(sum(total_amount), 2) AS revenue
FROM silver WHERE event_type = 'order.created' GROUP BY 1, 2"""
    ),
    "revenue_rollup": with_silver(
        """SELECT region, CAST(event_time AS DATE) AS order_date,
       grouping(region) = 0 AND grouping(CAST(event_time AS DATE)) = 1 AS is_region_total,
       grouping(region) = 1 AS is_grand_total,
       count(*)::BIGINT AS order_count, round(sum(total_amount), 2) AS revenue
FROM silver WHERE event_type = 'order.created' GROUP BY ROLLUP (region, CAST(event_time AS DATE))"""
    ),
    "distinct_customers_by_region": with_silver(
        """SELECT region, count(DISTINCT customer_id)::BIGINT AS customers, count(*)::BIGINT AS orders
FROM silver WHERE event_type = 'order.created' GROUP BY region"""
    ),
    "hourly_event_volume": with_silver(
        """SELECT topic, event_type, date_trunc('hour', event_time) AS hour, count(*)::BIGINT AS events,
       count(DISTINCT order_id)::BIGINT AS orders
FROM silver GROUP BY 1, 2, 3"""
    ),
    "product_item_revenue": with_silver(
        """SELECT item.product_id AS product_id, count(*)::BIGINT AS item_lines, count(DISTINCT order_id)::BIGINT AS orders,
       round(sum(item.price), 2) AS price_sum, min(item.price) AS min_price, max(item.price) AS max_price
FROM (SELECT order_id, unnest(items) AS item FROM silver WHERE event_type = 'order.created') GROUP BY 1"""
    ),
    "top_products": with_silver(
        """, counts AS (
  SELECT item.product_id AS product_id, count(DISTINCT order_id)::BIGINT AS orders
  FROM (SELECT order_id, unnest(items) AS item FROM silver WHERE event_type = 'order.created' AND order_id IS NOT NULL)
  WHERE item.product_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, c.product_id ASC) AS INTEGER) AS rank, c.product_id,
       p.product_name, orders
FROM counts c LEFT JOIN product_catalog p ON p.product_id = c.product_id
ORDER BY orders DESC, c.product_id ASC LIMIT 10"""
    ),
    "customer_order_summary": with_silver(
        """SELECT s.customer_id, count(DISTINCT order_id)::BIGINT AS orders, round(sum(total_amount), 2) AS revenue,
       min(event_time) AS first_order_at, max(event_time) AS last_order_at, count(DISTINCT region)::BIGINT AS regions,
       any_value(h.display_name) AS display_name, any_value(h.home_region) AS home_region
FROM silver s LEFT JOIN shoppers h ON h.customer_id = s.customer_id
WHERE event_type = 'order.created' AND s.customer_id IS NOT NULL GROUP BY s.customer_id"""
    ),
    "cohort_revenue": with_silver(
        """, c AS (SELECT * FROM silver WHERE event_type = 'order.created' AND customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, CAST(date_trunc('week', min(event_time)) AS DATE) AS cohort_week FROM c GROUP BY 1)
SELECT cohort_week, CAST(date_trunc('week', event_time) AS DATE) AS order_week,
       count(DISTINCT c.customer_id)::BIGINT AS customers, count(DISTINCT order_id)::BIGINT AS orders,
       round(sum(total_amount), 2) AS revenue
FROM c JOIN cohorts USING (customer_id) GROUP BY 1, 2"""
    ),
    "created_order_anomalies": with_silver(
        """SELECT topic, "partition", "offset", order_id,
       total_amount IS NULL AS null_total,
       total_amount IS NOT NULL AND (isnan(total_amount) OR total_amount < 0) AS bad_total,
       items IS NULL OR len(items) = 0 AS no_items,
       CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN false
            ELSE coalesce(list_sum(list_transform(items, lambda x: coalesce(x.price, 0.0))), 0.0) > total_amount + 0.005 END
         AS items_over_total,
       region IS NULL AS null_region, customer_id IS NULL AS null_customer
FROM silver WHERE event_type = 'order.created' AND (
  total_amount IS NULL OR isnan(total_amount) OR total_amount < 0 OR items IS NULL OR len(items) = 0
  OR region IS NULL OR customer_id IS NULL
  OR (NOT isnan(total_amount) AND coalesce(list_sum(list_transform(items, lambda x: coalesce(x.price, 0.0))), 0.0) > total_amount + 0.005))"""
    ),
    "order_payment_reconciliation": with_silver(
        _CREATED_LATEST
        + """, pays AS (
  SELECT order_id, count(*)::BIGINT AS payments, sum(payment_amount) AS paid_amount
  FROM silver WHERE event_type = 'payment.authorized' AND order_id IS NOT NULL GROUP BY 1
),
ids AS (SELECT DISTINCT order_id FROM silver WHERE order_id IS NOT NULL
        AND event_type IN ('order.created', 'payment.authorized'))
SELECT i.order_id, c.total_amount AS order_total, coalesce(p.payments, 0)::BIGINT AS payments, p.paid_amount,
  CASE WHEN c.order_id IS NULL THEN 'orphan_payment'
       WHEN coalesce(p.payments, 0) = 0 THEN 'unpaid'
       WHEN c.total_amount IS NULL OR p.paid_amount IS NULL OR isnan(c.total_amount) OR isnan(p.paid_amount) THEN 'unknown'
       WHEN abs(p.paid_amount - c.total_amount) <= 0.005 THEN 'paid'
       WHEN p.paid_amount > c.total_amount THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM ids i LEFT JOIN created_latest c USING (order_id) LEFT JOIN pays p USING (order_id)"""
    ),
    "duplicate_payments": with_silver(
        """SELECT order_id, count(*)::BIGINT AS payments, count(DISTINCT payment_id)::BIGINT AS distinct_payment_ids,
       sum(payment_amount) AS total_paid, min(event_time) AS first_at, max(event_time) AS last_at
FROM silver WHERE event_type = 'payment.authorized' AND order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""
    ),
    "orphan_events": with_silver(
        """SELECT order_id, count(*) FILTER (WHERE event_type = 'order.updated')::BIGINT AS updates,
       count(*) FILTER (WHERE event_type = 'payment.authorized')::BIGINT AS payments,
       count(*) FILTER (WHERE event_type NOT IN ('order.created', 'order.updated', 'payment.authorized'))::BIGINT AS other_events,
       min(event_time) AS first_event_time
FROM silver WHERE order_id IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE event_type = 'order.created') = 0"""
    ),
    "orders_never_updated": with_silver(
        """SELECT order_id, min(event_time) FILTER (WHERE event_type = 'order.created') AS created_at,
       arg_min({'v': region}, (epoch_us(event_time), "offset")) FILTER (WHERE event_type = 'order.created').v AS region
FROM silver WHERE order_id IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE event_type = 'order.created') > 0
   AND count(*) FILTER (WHERE event_type = 'order.updated') = 0"""
    ),
    "payment_latency": with_silver(
        """SELECT order_id, min(event_time) FILTER (WHERE event_type = 'order.created') AS created_at,
       min(event_time) FILTER (WHERE event_type = 'payment.authorized') AS first_payment_at,
       count(*) FILTER (WHERE event_type = 'payment.authorized')::BIGINT AS payments,
       (epoch_us(min(event_time) FILTER (WHERE event_type = 'payment.authorized'))
        - epoch_us(min(event_time) FILTER (WHERE event_type = 'order.created'))) / 1000000.0 AS latency_seconds
FROM silver WHERE order_id IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE event_type = 'order.created') > 0
   AND count(*) FILTER (WHERE event_type = 'payment.authorized') > 0"""
    ),
    "payment_method_mix_by_region": with_silver(
        _CREATED_LATEST
        + """, mix AS (
  SELECT c.region, p.payment_method, count(*)::BIGINT AS payments, round(sum(p.payment_amount), 2) AS amount
  FROM silver p LEFT JOIN created_latest c ON c.order_id = p.order_id
  WHERE p.event_type = 'payment.authorized' GROUP BY 1, 2
)
SELECT region, payment_method, payments, amount, payments / sum(payments) OVER (PARTITION BY region) AS share FROM mix"""
    ),
    "topic_type_mismatch": with_silver(
        """SELECT topic, event_type, count(*)::BIGINT AS events, min("offset") AS first_offset FROM silver
WHERE NOT ((event_type = 'order.created' AND topic = 'orders.created')
        OR (event_type = 'order.updated' AND topic = 'orders.updated')
        OR (event_type = 'payment.authorized' AND topic = 'payments.authorized'))
GROUP BY 1, 2"""
    ),
    "text_variant_report": with_silver(
        """, vals AS (
  SELECT 'event_type' AS field_name, event_type AS raw_value FROM silver
  UNION ALL SELECT 'region', region FROM silver
  UNION ALL SELECT 'new_status', new_status FROM silver
  UNION ALL SELECT 'payment_method', payment_method FROM silver
),
counts AS (
  SELECT field_name, raw_value, lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) AS normal_form,
         count(*)::BIGINT AS rows
  FROM vals WHERE raw_value IS NOT NULL GROUP BY 1, 2
)
SELECT field_name, normal_form, raw_value, rows FROM counts
WHERE (field_name, normal_form) IN (SELECT field_name, normal_form FROM counts GROUP BY 1, 2 HAVING count(*) >= 2)"""
    ),
    "key_payload_mismatch": with_silver(
        """SELECT s.topic, s."partition", s."offset", r.message_key, s.order_id, s.event_type
FROM silver s JOIN raw r USING (topic, "partition", "offset")
WHERE r.message_key IS NULL OR s.order_id IS NULL OR r.message_key <> s.order_id"""
    ),
    "replayed_messages": """SELECT topic, "partition", "offset", count(*)::BIGINT AS copies,
       count(DISTINCT (coalesce(hex(key), '<null>'), coalesce(hex(value), '<null>'), coalesce(CAST("timestamp" AS VARCHAR), '<null>'))) = 1 AS identical
FROM order_messages GROUP BY 1, 2, 3 HAVING count(*) >= 2""",
    "repeated_business_events": with_silver(
        """SELECT topic, message_key, message_value, count(*)::BIGINT AS occurrences,
       min(kafka_timestamp) AS first_timestamp, max(kafka_timestamp) AS last_timestamp
FROM raw WHERE message_value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2"""
    ),
    "offset_gap_report": """SELECT topic, "partition", "offset" AS after_offset, nxt AS next_offset, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM order_messages WHERE "offset" IS NOT NULL))
WHERE nxt - "offset" > 1""",
    "partition_progress": with_silver(
        """SELECT topic, "partition", count(DISTINCT "offset")::BIGINT AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min(kafka_timestamp) AS min_timestamp, max(kafka_timestamp) AS max_timestamp,
       count(*) FILTER (WHERE message_key IS NULL)::BIGINT AS null_keys
FROM raw GROUP BY 1, 2"""
    ),
    "hot_key_report": with_silver(
        """SELECT CAST(row_number() OVER (ORDER BY messages DESC, message_key) AS INTEGER) AS rank, message_key, messages,
       messages / (SELECT count(*) FROM raw) AS share
FROM (SELECT message_key, count(*)::BIGINT AS messages FROM raw WHERE message_key IS NOT NULL GROUP BY 1)
ORDER BY messages DESC, message_key LIMIT 20"""
    ),
    "oversized_messages": with_silver(
        """SELECT topic, "partition", "offset", octet_length(encode(message_value))::BIGINT AS value_bytes, event_type
FROM timed WHERE octet_length(encode(message_value)) > 4096"""
    ),
    "json_payload_parse": with_silver(
        """SELECT topic, "partition", "offset", event_type, event_time_text AS event_time, order_id, customer_id, region,
       items, total_amount, new_status, payment_id, payment_amount AS amount, payment_method AS method FROM timed"""
    ),
    "event_time_parse": with_silver(
        """SELECT topic, "partition", "offset", event_time_text, event_time,
       event_time_text IS NOT NULL AND event_time IS NULL AS parse_failed FROM timed"""
    ),
    "expectation_failure_counts": with_silver(
        """SELECT rule_name, failed, checked FROM (
  SELECT 'valid_event_type' AS rule_name, count(*) FILTER (WHERE event_type IS NULL)::BIGINT AS failed, count(*)::BIGINT AS checked FROM timed
  UNION ALL SELECT 'valid_event_time', count(*) FILTER (WHERE event_time IS NULL)::BIGINT, count(*)::BIGINT FROM timed
  UNION ALL SELECT 'all_rules', count(*) FILTER (WHERE event_type IS NULL OR event_time IS NULL)::BIGINT, count(*)::BIGINT FROM timed)"""
    ),
    "quarantine_bad_messages": with_silver(
        """SELECT topic, "partition", "offset", message_key, message_value, kafka_timestamp,
       event_type IS NULL AS missing_type, event_time IS NULL AS missing_time, unparsable
FROM timed WHERE event_type IS NULL OR event_time IS NULL"""
    ),
    "quarantine_replay": with_silver(
        """SELECT coalesce(event_type, CASE topic WHEN 'orders.created' THEN 'order.created' WHEN 'orders.updated' THEN 'order.updated'
                           WHEN 'payments.authorized' THEN 'payment.authorized' END) AS event_type,
       coalesce(event_time, CASE WHEN regexp_full_match(event_time_text, '[0-9]{10}')
                                 THEN to_timestamp(event_time_text::BIGINT) END, kafka_timestamp) AS event_time,
       order_id, customer_id, region, items, total_amount, new_status, payment_id, payment_amount, payment_method,
       kafka_timestamp, topic, "partition", "offset", event_type IS NULL AS type_repaired, event_time IS NULL AS time_repaired
FROM timed WHERE (event_type IS NULL OR event_time IS NULL) AND NOT unparsable AND order_id IS NOT NULL"""
    ),
    "unpaid_order_alerts": with_silver(
        """, times AS (
  SELECT order_id, min(event_time) FILTER (WHERE event_type = 'order.created') AS created_at FROM silver
  WHERE order_id IS NOT NULL GROUP BY order_id),
due AS (SELECT order_id, created_at, created_at + INTERVAL 24 HOUR AS due_at FROM times WHERE created_at IS NOT NULL),
paid AS (SELECT order_id, event_time FROM silver WHERE event_type = 'payment.authorized')
SELECT order_id, created_at, due_at, (SELECT min(event_time) FROM paid WHERE paid.order_id = due.order_id) AS paid_late_at
FROM due WHERE due_at <= (SELECT max(event_time) FROM silver)
  AND NOT EXISTS (SELECT 1 FROM paid WHERE paid.order_id = due.order_id AND event_time <= due_at)"""
    ),
    "status_history_batch": with_history(
        'SELECT order_id, new_status, event_time, topic, "partition", "offset", __START_AT, __END_AT FROM history'
    ),
    "current_order_status": with_history(
        """SELECT order_id, new_status, event_time AS status_effective_time, "partition", "offset"
FROM history WHERE __END_AT IS NULL"""
    ),
    "metric_status_current": with_history(
        "SELECT new_status, count(DISTINCT order_id)::BIGINT AS orders FROM history WHERE __END_AT IS NULL GROUP BY 1"
    ),
    "metric_status_history": with_history(
        "SELECT new_status, __END_AT IS NULL AS is_current, count(*)::BIGINT AS status_versions FROM history GROUP BY 1, 2"
    ),
    "status_as_of": with_history(
        """SELECT order_id, arg_max({'v': new_status}, (epoch_us(event_time), "offset")).v AS new_status,
       max(event_time) AS status_since
FROM history WHERE event_time <= TIMESTAMP '2026-03-15 12:00:00' GROUP BY 1"""
    ),
    "status_durations": with_history(
        """SELECT order_id, "offset" AS start_offset, new_status, event_time AS started_at, _end_time AS ended_at,
       (epoch_us(_end_time) - epoch_us(event_time)) / 1000000.0 AS duration_seconds FROM history"""
    ),
    "status_dwell_stats": with_history(
        """, d AS (SELECT new_status, (epoch_us(_end_time) - epoch_us(event_time)) / 1000000.0 AS s FROM history
           WHERE _end_time IS NOT NULL)
SELECT new_status, count(*)::BIGINT AS versions, avg(s) AS mean_seconds, quantile_disc(s, 0.5) AS median_seconds,
       min(s) AS min_seconds, max(s) AS max_seconds FROM d GROUP BY 1"""
    ),
    "status_transitions": with_history(
        """SELECT new_status AS from_status, nxt AS to_status, count(*)::BIGINT AS transitions FROM (
  SELECT new_status, lead(new_status) OVER (PARTITION BY order_id ORDER BY event_time, "offset") AS nxt, __END_AT FROM history)
WHERE __END_AT IS NOT NULL GROUP BY 1, 2"""
    ),
    "order_funnel": with_history(
        """SELECT new_status, count(DISTINCT order_id)::BIGINT AS orders_reached,
       count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM history) AS share FROM history GROUP BY 1"""
    ),
    "stuck_orders": with_history(
        """SELECT order_id, new_status, event_time AS status_since,
       (epoch_us((SELECT max(event_time) FROM history)) - epoch_us(event_time)) / 3600000000.0 AS hours_in_status
FROM history WHERE __END_AT IS NULL AND new_status IN ('pending', 'confirmed')
  AND (epoch_us((SELECT max(event_time) FROM history)) - epoch_us(event_time)) / 3600000000.0 > 48"""
    ),
    "daily_status_snapshot": with_history(
        """, days AS (SELECT unnest(generate_series(CAST(min(event_time) AS DATE), CAST(max(event_time) AS DATE), INTERVAL 1 DAY)) AS d
          FROM history),
v AS (SELECT order_id, new_status, event_time, "offset" FROM history)
SELECT CAST(d AS DATE) AS snapshot_date, new_status, count(*)::BIGINT AS orders FROM (
  SELECT d, order_id, arg_max({'v': new_status}, (epoch_us(event_time), "offset")).v AS new_status
  FROM days JOIN v ON v.event_time < d + INTERVAL 1 DAY GROUP BY d, order_id)
GROUP BY 1, 2"""
    ),
    "current_status_by_region": with_history(
        _CREATED_LATEST
        + """SELECT c.region, h.new_status, c.order_id IS NOT NULL AS has_created, count(*)::BIGINT AS orders
FROM history h LEFT JOIN created_latest c USING (order_id) WHERE h.__END_AT IS NULL GROUP BY 1, 2, 3"""
    ),
    "order_cycle_time": with_history(
        """, created AS (SELECT order_id, min(event_time) AS created_at FROM silver
                WHERE event_type = 'order.created' AND order_id IS NOT NULL GROUP BY 1),
delivered AS (SELECT order_id, min(event_time) AS delivered_at FROM history
              WHERE new_status = 'delivered' GROUP BY 1)
SELECT order_id, created_at, delivered_at, (epoch_us(delivered_at) - epoch_us(created_at)) / 3600000000.0 AS cycle_hours
FROM created JOIN delivered USING (order_id)"""
    ),
    "order_facts": with_history(
        _CREATED_LATEST
        + """, per AS (
  SELECT order_id, count(*) FILTER (WHERE event_type = 'order.updated')::BIGINT AS updates,
         count(*) FILTER (WHERE event_type = 'payment.authorized')::BIGINT AS payments,
         sum(payment_amount) FILTER (WHERE event_type = 'payment.authorized') AS paid_amount,
         max(event_time) AS last_event_time
  FROM silver WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT p.order_id, c.customer_id, c.region, c.total_amount, c.event_time AS created_at, h.new_status AS current_status,
       h.event_time AS status_time, p.updates, p.payments, p.paid_amount, p.last_event_time
FROM per p LEFT JOIN created_latest c USING (order_id)
LEFT JOIN (SELECT * FROM history WHERE __END_AT IS NULL) h USING (order_id)"""
    ),
    "order_status_history": with_history(
        'SELECT order_id, new_status, event_time, topic, "partition", "offset", __START_AT, __END_AT FROM history'
    ),
    "status_update_stream": with_silver(
        """SELECT order_id, new_status, event_time, topic, "partition", "offset",
       {'event_time': event_time, 'offset': "offset"} AS _seq FROM silver WHERE event_type = 'order.updated'"""
    ),
    "orders_by_region_stream": with_silver(
        """SELECT region, count(*)::BIGINT AS order_count, round(sum(total_amount), 2) AS total_revenue
FROM silver WHERE event_type = 'order.created' GROUP BY region"""
    ),
    "payment_stream_dedup": with_silver(
        """SELECT payment_id, order_id, payment_amount, payment_method, event_time, kafka_timestamp, topic, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY kafka_timestamp, "partition", "offset") AS _rn
      FROM silver WHERE event_type = 'payment.authorized' AND payment_id IS NOT NULL) WHERE _rn = 1"""
    ),
    "update_run_all_datasets": with_history(
        """SELECT 'raw_kafka_orders' AS dataset, (SELECT count(*) FROM raw)::BIGINT AS row_count
UNION ALL SELECT 'silver_order_events', (SELECT count(*) FROM silver)::BIGINT
UNION ALL SELECT 'gold_orders_by_region', (SELECT count(DISTINCT coalesce(region, '<null>') || CASE WHEN region IS NULL THEN '0' ELSE '1' END)
                                            FROM silver WHERE event_type = 'order.created')::BIGINT
UNION ALL SELECT 'gold_payments_by_method', (SELECT count(*) FROM (SELECT DISTINCT payment_method FROM silver
                                              WHERE event_type = 'payment.authorized'))::BIGINT
UNION ALL SELECT 'gold_event_counts_by_type', (SELECT count(DISTINCT event_type) FROM silver)::BIGINT
UNION ALL SELECT 'gold_order_status_history', (SELECT count(*) FROM history)::BIGINT"""
    ),
    "late_update_report": with_history(
        """SELECT u.order_id, u.topic, u."partition", u."offset", u.event_time, u.kafka_timestamp,
       count(*)::BIGINT AS overtaken_by,
       (epoch_us(u.kafka_timestamp) - epoch_us(min(v.kafka_timestamp))) / 1000000.0 AS lag_seconds
FROM upd u JOIN upd v ON v.order_id = u.order_id
  AND (v.event_time > u.event_time OR (v.event_time = u.event_time AND v."offset" > u."offset"))
  AND v.kafka_timestamp < u.kafka_timestamp
GROUP BY 1, 2, 3, 4, 5, 6"""
    ),
    "status_change_feed": None,
    "order_assemble": _SHOP
    + "SELECT order_id, items, raw_total, round(raw_total, 2) AS total_amount FROM assembled",
    "shop_payment_reconciliation": _SHOP
    + """, pays AS (SELECT order_id, count(*)::BIGINT AS payments, sum(amount) AS paid_amount FROM pa GROUP BY 1)
SELECT a.order_id, a.raw_total AS order_total, coalesce(p.payments, 0)::BIGINT AS payments, p.paid_amount,
  CASE WHEN coalesce(p.payments, 0) = 0 THEN 'unpaid'
       WHEN a.raw_total IS NULL OR p.paid_amount IS NULL OR isnan(a.raw_total) OR isnan(p.paid_amount) THEN 'unknown'
       WHEN abs(p.paid_amount - a.raw_total) <= 0.005 THEN 'paid'
       WHEN p.paid_amount > a.raw_total THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM assembled a LEFT JOIN pays p USING (order_id)""",
    "producer_source_validation": """
SELECT 'shop_orders' AS table_name, 'repeated_row' AS check_name,
       ((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)))::BIGINT AS failing_rows
UNION ALL SELECT 'shop_orders', 'null_placed_at', count(*) FILTER (WHERE placed_at IS NULL)::BIGINT FROM shop_orders
UNION ALL SELECT 'order_lines', 'unknown_order', count(*)::BIGINT FROM order_lines
  WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_lines', 'unknown_product', count(*)::BIGINT FROM order_lines
  WHERE product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
UNION ALL SELECT 'order_lines', 'bad_quantity', count(*) FILTER (WHERE quantity <= 0)::BIGINT FROM order_lines
UNION ALL SELECT 'order_lines', 'null_price', count(*) FILTER (WHERE unit_price IS NULL)::BIGINT FROM order_lines
UNION ALL SELECT 'status_changes', 'missing_status',
  count(*) FILTER (WHERE new_status IS NULL OR trim(new_status, ' ') = '')::BIGINT FROM status_changes
UNION ALL SELECT 'payment_auths', 'unknown_order', count(*)::BIGINT FROM payment_auths
  WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)""",
    "publish_roundtrip_counts": """
WITH so AS (SELECT DISTINCT * FROM shop_orders), sc AS (SELECT DISTINCT * FROM status_changes),
pa AS (SELECT DISTINCT * FROM payment_auths)
SELECT 'order.created' AS event_type, count(*)::BIGINT AS sent, count(placed_at)::BIGINT AS landed,
       (count(*) - count(placed_at))::BIGINT AS dropped FROM so
UNION ALL SELECT 'order.updated', count(*)::BIGINT, count(changed_at)::BIGINT, (count(*) - count(changed_at))::BIGINT FROM sc
UNION ALL SELECT 'payment.authorized', count(*)::BIGINT, count(authorized_at)::BIGINT,
  (count(*) - count(authorized_at))::BIGINT FROM pa""",
}


def _history_chain(suffix: str, raw_filter: str) -> str:
    """The cleaning and history views renamed with ``suffix``, over raw rows matching ``raw_filter``."""
    text = (CLEANED_EVENTS_SQL.rstrip() + HISTORY_SQL).replace("WITH raw AS (", "raw AS (", 1)
    text = text.replace('WHERE _copy = 1 AND topic IN', f"WHERE _copy = 1 AND {raw_filter} AND topic IN", 1)
    for name in ("raw", "js", "parsed", "timed", "silver", "upd", "history"):
        text = text.replace(f"{name} AS (", f"{name}{suffix} AS (").replace(f"FROM {name}\n", f"FROM {name}{suffix}\n")
        text = text.replace(f"FROM {name})", f"FROM {name}{suffix})").replace(f"FROM {name} ", f"FROM {name}{suffix} ")
    return text


_FEED_COLUMNS = 'order_id, new_status, event_time, topic, "partition", "offset", __START_AT, __END_AT'

REPORT_SQL["status_change_feed"] = (
    "WITH "
    + _history_chain("_old", "\"timestamp\" < TIMESTAMPTZ '2026-03-16 00:00:00+00'")
    + ",\n"
    + _history_chain("_new", "true").lstrip(",\n")
    + f""",
feed AS (
  SELECT o.order_id AS o_id, o.__START_AT AS o_start, n.order_id AS n_id, n.__START_AT AS n_start,
         {{'new_status': o.new_status, 'event_time': o.event_time, 'topic': o.topic, 'partition': o."partition",
           'offset': o."offset", 'end': o.__END_AT}} AS o_img,
         {{'new_status': n.new_status, 'event_time': n.event_time, 'topic': n.topic, 'partition': n."partition",
           'offset': n."offset", 'end': n.__END_AT}} AS n_img
  FROM history_old o FULL OUTER JOIN history_new n ON o.order_id = n.order_id AND o.__START_AT = n.__START_AT
)
SELECT 'insert' AS change_type, n_id AS order_id, n_img.new_status, n_img.event_time, n_img.topic, n_img."partition",
       n_img."offset", n_start AS __START_AT, n_img."end" AS __END_AT FROM feed WHERE o_id IS NULL
UNION ALL
SELECT 'delete', o_id, o_img.new_status, o_img.event_time, o_img.topic, o_img."partition", o_img."offset", o_start,
       o_img."end" FROM feed WHERE n_id IS NULL
UNION ALL
SELECT 'update_preimage', o_id, o_img.new_status, o_img.event_time, o_img.topic, o_img."partition", o_img."offset", o_start,
       o_img."end" FROM feed WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_img IS DISTINCT FROM n_img
UNION ALL
SELECT 'update_postimage', n_id, n_img.new_status, n_img.event_time, n_img.topic, n_img."partition", n_img."offset", n_start,
       n_img."end" FROM feed WHERE o_id IS NOT NULL AND n_id IS NOT NULL AND o_img IS DISTINCT FROM n_img"""
)

REPORT_SQL["status_at_payment"] = with_history(
    """SELECT p.topic, p."partition", p."offset", p.order_id, p.payment_id, p.payment_amount, p.event_time AS paid_at,
       h.order_id IS NOT NULL AS has_status, h.new_status, h.event_time AS status_since
FROM (SELECT * FROM silver WHERE event_type = 'payment.authorized') p
LEFT JOIN history h ON h.order_id = p.order_id AND h.event_time <= p.event_time
QUALIFY row_number() OVER (PARTITION BY p.topic, p."partition", p."offset"
                           ORDER BY h.event_time DESC NULLS LAST, h."offset" DESC NULLS LAST) = 1"""
)

REPORT_SQL["products_bought_together"] = with_silver(
    """, items AS (SELECT order_id, unnest(items) AS item FROM silver WHERE event_type = 'order.created' AND order_id IS NOT NULL),
lines AS (SELECT DISTINCT order_id, item.product_id AS product FROM items WHERE item.product_id IS NOT NULL),
sizes AS (SELECT product, count(*) AS orders FROM lines GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*)::BIGINT AS orders_together
          FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM lines) / (a.orders * b.orders) AS lift
FROM pairs JOIN sizes a ON a.product = product_a JOIN sizes b ON b.product = product_b"""
)

REPORT_SQL["metric_totals"] = f"""
WITH orders_by_region AS ({REPORT_SQL["gold_orders_by_region"]}), payments_by_method AS ({REPORT_SQL["gold_payments_by_method"]}),
events_by_type AS ({REPORT_SQL["gold_event_counts_by_type"]}), versions AS ({REPORT_SQL["status_history_batch"]})
SELECT 'orders_by_region' AS metric_view, 'order_count' AS measure, sum(order_count)::DOUBLE AS value FROM orders_by_region
UNION ALL SELECT 'orders_by_region', 'total_revenue', sum(total_revenue) FROM orders_by_region
UNION ALL SELECT 'payments_by_method', 'payment_count', sum(payment_count) FROM payments_by_method
UNION ALL SELECT 'payments_by_method', 'total_amount', sum(total_amount) FROM payments_by_method
UNION ALL SELECT 'event_counts_by_type', 'event_count', sum(event_count) FROM events_by_type
UNION ALL SELECT 'order_status_current', 'orders', count(DISTINCT order_id) FILTER (WHERE __END_AT IS NULL) FROM versions
UNION ALL SELECT 'order_status_history', 'status_versions', count(*) FROM versions"""

REPORT_SQL["active_customers_by_period"] = with_silver(
    """, created AS (SELECT event_time::DATE AS day, region, customer_id, order_id FROM silver
                     WHERE event_type = 'order.created' AND customer_id IS NOT NULL),
periods AS (SELECT 'day' AS grain, day AS period_start, * FROM created
            UNION ALL SELECT 'week', date_trunc('week', day)::DATE, * FROM created
            UNION ALL SELECT 'all', NULL::DATE, * FROM created)
SELECT grain, period_start, false AS all_regions, region, count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT order_id)::BIGINT AS orders
FROM periods GROUP BY grain, period_start, region
UNION ALL SELECT grain, period_start, true, NULL, count(DISTINCT customer_id)::BIGINT, count(DISTINCT order_id)::BIGINT
FROM periods GROUP BY grain, period_start"""
)

REPORT_SQL["full_refresh_rebuild"] = (
    "SELECT * FROM (" + REPORT_SQL["update_run_all_datasets"] + ") WHERE dataset <> 'raw_kafka_orders'"
)
# The message table is one file, so the refine flow runs one micro-batch (id 0).
REPORT_SQL["rule_failures_by_batch"] = REPORT_SQL["expectation_failure_counts"].replace(
    "SELECT rule_name, failed, checked FROM (", "SELECT CAST(0 AS BIGINT) AS batch_id, rule_name, failed, checked FROM (", 1
)


def all_queries() -> dict[str, str]:
    """Every report with reference SQL, by query name."""
    return {name: sql for name, sql in REPORT_SQL.items() if sql}
