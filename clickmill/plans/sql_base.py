"""Reference SQL of the load's stages, for DuckDB over the raw tables as views.

The tests compare each job with a query built from these common table
expressions.  They follow the plain relational reading of each stage (window
ranking and literal ``EXCEPT``), independent of how the Spark jobs are planned.
Times are UTC wall time without a zone.
"""

# Every stage of the load as a common table expression, from the raw views
# click_log, item_catalog and table_contract.
LOAD_STAGES_SQL = r"""
WITH parsed AS (
  SELECT TRY_CAST(id AS INTEGER) AS id,
         CASE WHEN regexp_full_match(event_timestamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(event_timestamp, '%m/%d/%Y %H:%M') END AS event_timestamp,
         device_type, session_id, visitor_id, item_id, redirection_source, is_add_to_cart, is_order_placed
  FROM click_log
), keyed_clicks AS (
  SELECT * FROM parsed WHERE session_id IS NOT NULL AND item_id IS NOT NULL
), scored_clicks AS (
  SELECT *,
    (CASE WHEN id IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN event_timestamp IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN device_type IS NULL OR device_type IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN session_id IS NULL OR session_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN visitor_id IS NULL OR visitor_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN item_id IS NULL OR item_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN redirection_source IS NULL OR redirection_source IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN is_add_to_cart IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN is_order_placed IS NULL THEN 1 ELSE 0 END) AS n_missing
  FROM keyed_clicks
), sparse_clicks AS (
  SELECT id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source,
         is_add_to_cart, is_order_placed
  FROM scored_clicks WHERE n_missing >= 6
), complete_clicks AS (
  SELECT DISTINCT id, event_timestamp, device_type, session_id, visitor_id, item_id, redirection_source,
         is_add_to_cart, is_order_placed
  FROM scored_clicks WHERE n_missing < 6
), clicks_filled AS (
  SELECT coalesce(id, -1) AS id,
         coalesce(event_timestamp, TIMESTAMP '1999-01-01 00:00:00') AS event_timestamp,
         coalesce(device_type, 'unknown') AS device_type, session_id, visitor_id, item_id,
         coalesce(redirection_source, 'unknown') AS redirection_source,
         coalesce(is_add_to_cart, false) AS is_add_to_cart, coalesce(is_order_placed, false) AS is_order_placed
  FROM complete_clicks
), clicks_lowered AS (
  SELECT DISTINCT id, event_timestamp, device_type, session_id, visitor_id, item_id,
         lower(redirection_source) AS redirection_source, is_add_to_cart, is_order_placed
  FROM clicks_filled
), clean_clicks AS (
  SELECT * FROM clicks_lowered
  QUALIFY row_number() OVER (PARTITION BY session_id, item_id ORDER BY
    event_timestamp DESC NULLS LAST, id DESC NULLS LAST, device_type DESC NULLS LAST,
    visitor_id DESC NULLS LAST, redirection_source DESC NULLS LAST,
    is_add_to_cart DESC NULLS LAST, is_order_placed DESC NULLS LAST) = 1
), superseded_clicks AS (
  SELECT * FROM clicks_lowered EXCEPT SELECT * FROM clean_clicks
), keyed_items AS (
  SELECT item_id, item_price, product_type, department_name, vendor_id, vendor_name
  FROM item_catalog WHERE item_id IS NOT NULL
), scored_items AS (
  SELECT *,
    (CASE WHEN item_id IS NULL OR item_id IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN item_price IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN product_type IS NULL OR product_type IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN department_name IS NULL OR department_name IN ('', 'null', 'NULL') THEN 1 ELSE 0 END)
    + (CASE WHEN vendor_id IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN vendor_name IS NULL OR vendor_name IN ('', 'null', 'NULL') THEN 1 ELSE 0 END) AS n_missing
  FROM keyed_items
), sparse_items AS (
  SELECT item_id, item_price, product_type, department_name, vendor_id, vendor_name
  FROM scored_items WHERE n_missing >= 4
), complete_items AS (
  SELECT DISTINCT item_id, item_price, product_type, department_name, vendor_id, vendor_name
  FROM scored_items WHERE n_missing < 4
), items_filled AS (
  SELECT item_id,
         CASE WHEN item_price IS NULL OR isnan(item_price) THEN -1.0 ELSE item_price END AS item_price,
         coalesce(product_type, 'unknown') AS product_type,
         coalesce(department_name, 'unknown') AS department_name,
         coalesce(vendor_id, -1) AS vendor_id, coalesce(vendor_name, 'unknown') AS vendor_name
  FROM complete_items
), items_distinct AS (
  SELECT DISTINCT * FROM items_filled
), clean_items AS (
  SELECT * FROM items_distinct
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY
    item_price DESC NULLS LAST, product_type DESC NULLS LAST, department_name DESC NULLS LAST,
    vendor_id DESC NULLS LAST, vendor_name DESC NULLS LAST) = 1
), conflicting_items AS (
  SELECT * FROM items_distinct EXCEPT SELECT * FROM clean_items
), clicks_join_items AS (
  SELECT c.item_id, c.id, c.event_timestamp, c.device_type, c.session_id, c.visitor_id,
         c.redirection_source, c.is_add_to_cart, c.is_order_placed,
         i.item_price, i.product_type, i.department_name, i.vendor_id, i.vendor_name
  FROM clean_clicks c LEFT JOIN clean_items i ON c.item_id = i.item_id
), joined_filled AS (
  SELECT item_id, id, event_timestamp, device_type, session_id, visitor_id, redirection_source,
         is_add_to_cart, is_order_placed,
         coalesce(item_price, -1.0) AS item_price, coalesce(product_type, 'unknown') AS product_type,
         coalesce(department_name, 'unknown') AS department_name, coalesce(vendor_id, -1) AS vendor_id,
         coalesce(vendor_name, 'unknown') AS vendor_name
  FROM clicks_join_items
), load_time AS (
  SELECT date_trunc('second', greatest(
           (SELECT max(timezone('UTC', landed_at)) FROM click_log),
           (SELECT max(timezone('UTC', landed_at)) FROM item_catalog))) AS t
), final_rows AS (
  SELECT item_id, id AS event_id, event_timestamp, device_type AS user_device_type, session_id,
         visitor_id, redirection_source, is_add_to_cart, is_order_placed, item_price, product_type,
         department_name, vendor_id, vendor_name, CAST(event_timestamp AS DATE) AS event_d
  FROM joined_filled
), final_table AS (
  SELECT f.*, (SELECT t FROM load_time) AS record_load_ts FROM final_rows f
)
"""


def stage_sql(select: str) -> str:
    """A query over the load's stages: :data:`LOAD_STAGES_SQL` followed by ``select``."""
    return LOAD_STAGES_SQL + select


# Names of the stage expressions above, for renaming a second copy of them.
STAGE_NAMES = [
    "parsed", "keyed_clicks", "scored_clicks", "sparse_clicks", "complete_clicks", "clicks_filled",
    "clicks_lowered", "clean_clicks", "superseded_clicks", "keyed_items", "scored_items", "sparse_items",
    "complete_items", "items_filled", "items_distinct", "clean_items", "conflicting_items",
    "clicks_join_items", "joined_filled", "load_time", "final_rows", "final_table",
]


def stages_over(prefix: str, clicks_source: str, items_source: str = "item_catalog") -> str:
    """The stage expressions over other sources, every name prefixed; no leading WITH."""
    import re

    body = LOAD_STAGES_SQL.strip()
    assert body.startswith("WITH ")
    body = body[len("WITH "):]
    body = body.replace("FROM click_log\n), keyed_clicks", f"FROM {clicks_source}\n), keyed_clicks", 1)
    body = body.replace("FROM item_catalog WHERE item_id IS NOT NULL", f"FROM {items_source} WHERE item_id IS NOT NULL", 1)
    pattern = re.compile(r"\b(" + "|".join(STAGE_NAMES) + r")\b")
    return pattern.sub(lambda m: prefix + m.group(1), body)
