"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from clickledger.schemas import CSV_COLUMNS

CLICKS = "count(*) FILTER (event_type = 'click')"
IMPRESSIONS = "count(*) FILTER (event_type = 'impression')"
INTERACTIONS = "count(*) FILTER (event_type IN ('click', 'impression'))"
COST = "round(sum(CASE WHEN event_type = 'click' THEN cost_per_click ELSE 0 END), 2)::DOUBLE"
COUNTS_AND_COST = f"{CLICKS} AS clicks, {IMPRESSIONS} AS impressions, {COST} AS cost"


def percentage(numerator: str, denominator: str) -> str:
    return f"round(({numerator})::DOUBLE / nullif({denominator}, 0) * 100, 2)"


def round_to_cents(amount: str) -> str:
    return f"round(coalesce({amount}, 0), 2)::DOUBLE"


def exact(stored_cost: str) -> str:
    return f"TRY_CAST({stored_cost} AS DECIMAL(30, 6))"


def z_score(x1: str, n1: str, x2: str, n2: str) -> str:
    p_pooled = f"(({x1} + {x2}) / ({n1} + {n2}))"
    return f"""CASE WHEN {n1} > 0 AND {n2} > 0 AND {p_pooled} > 0 AND {p_pooled} < 1
        THEN ({x1} / {n1} - {x2} / {n2}) / sqrt({p_pooled} * (1 - {p_pooled}) * (1 / {n1} + 1 / {n2})) END"""


def event_measures(prefix: str = "") -> str:
    """Return SQL aggregating events into clicks, impressions, cost, interactions and CTR."""
    return f"""{CLICKS} AS {prefix}clicks, {IMPRESSIONS} AS {prefix}impressions,
        {COST} AS {prefix}cost, {INTERACTIONS} AS {prefix}interactions,
        {percentage(CLICKS, INTERACTIONS)} AS {prefix}ctr"""


def delta_measures(level: str) -> str:
    """Return SQL aggregating stored deltas into clicks, impressions, cost, interactions and CTR."""
    return f"""sum({level}_clicks)::BIGINT AS {level}_clicks,
        sum({level}_impressions)::BIGINT AS {level}_impressions,
        round(sum({exact(f"{level}_cost")}), 2)::DOUBLE AS {level}_cost,
        sum({level}_interactions)::BIGINT AS {level}_interactions,
        {percentage(f"sum({level}_clicks)", f"sum({level}_interactions)")} AS {level}_ctr"""


def _parse_number(text: str, scale: int) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    cast_expr = f"TRY_CAST({text} AS DECIMAL(18, {scale}))"
    return f"if(regexp_full_match({text}, '{pattern}'), {cast_expr}, NULL)"


# Defines ``parsed``: every message with its JSON ``body`` and event columns.
PARSED_CTE = f"""
    bodies AS (
        SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS body
        FROM (SELECT *, try(decode(msg_value)) AS payload FROM ad_messages)
    ),
    parsed AS MATERIALIZED (
        SELECT *,
            body ->> 'event_id' AS event_id,
            {_parse_number("(body ->> 'timestamp')", 0)}::BIGINT AS seconds,
            CASE WHEN seconds BETWEEN 0 AND 253402300799
                 THEN make_timestamp(seconds * 1000000) END AS event_time,
            body ->> 'event_type' AS event_type,
            body ->> 'user_id' AS user_id,
            body ->> 'ad_id' AS ad_id,
            body ->> 'campaign_id' AS campaign_id,
            {_parse_number("(body ->> 'cost_per_click')", 6)} AS cost_per_click,
            make_timestamp(epoch_us(broker_time)) AS arrived
        FROM bodies
    )
"""


def _csv_field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


# Defines ``lines`` (every CSV line, parsed using its file's header) and ``accepted`` (valid rows).
CSV_LINES_CTE = f"""
    split AS (
        SELECT *, [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM event_csv_lines
    ),
    headers AS (
        SELECT file_id, min(line_no) AS header_no, arg_min(fields, line_no) AS names
        FROM split GROUP BY file_id
    ),
    lines AS (
        SELECT file_id, line_no, header_no, line_text,
            {", ".join(f"{_csv_field(name)} AS {name}" for name in CSV_COLUMNS[:-1])},
            {_csv_field("cost_per_click")} AS price_text,
            {_parse_number("price_text", 6)} AS cost_per_click,
            [name FOR name IN {list(CSV_COLUMNS)} IF NOT list_contains(names, name)] AS missing,
            line_no > header_no AND line_text <> '' AS is_data,
            len(missing) = 0 AND (price_text IS NULL OR cost_per_click IS NOT NULL) AS is_sound
        FROM split JOIN headers USING (file_id)
    ),
    accepted AS (FROM lines WHERE is_data AND is_sound)
"""


def to_utc(timestamp: str) -> str:
    """Return SQL converting a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"
