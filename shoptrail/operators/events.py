"""Filtering and flattening the nested event export. All functions also work on streams."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from shoptrail.functions import urls
from shoptrail.functions.bags import has_duplicate_key, param, strict_param
from shoptrail.functions.dates import parse_day
from shoptrail.functions.sql import columns, aliased_columns, is_in, quote
from shoptrail.settings import PROMOTED_PARAMS, DateRange

NOT_SET = "(not set)"
UNKNOWN = "unknown"

VIEW_EVENTS = ("page_view", "screen_view")
IS_VIEW = is_in("event_name", VIEW_EVENTS)

# A session is keyed by user and session number. Reports use ``session_id``, which concatenates the
# two without a separator, so different sessions can occasionally collide.
SESSION_COLUMNS = ("user_pseudo_id", "ga_session_id")
TRAFFIC_COLUMNS = ("source", "medium", "campaign")

_PARAM_SLOTS = {
    **PROMOTED_PARAMS,
    "engagement_time_msec": "int",
    "registration_step": "string",
    "registration_existing_cust": "string",
    "search_term": "string",
}
_PARAM_EXPRS = {
    key: param("event_params", key, value_type)
    for key, value_type in _PARAM_SLOTS.items()
}
_TRANSACTION_ID = "ecommerce.transaction_id"

# SQL expressions that extract flat fields from a nested event, keyed by field name.
FIELDS = {
    **_PARAM_EXPRS,
    "shard_day": parse_day("shard"),
    "intraday_day": f"IF(startswith(shard, 'intraday_'), {parse_day('substr(shard, 10)')}, NULL)",
    "event_day": parse_day("event_date"),
    "session_id": f"concat(user_pseudo_id, string({_PARAM_EXPRS['ga_session_id']}))",
    "hostname": "device.web_info.hostname",
    "source": "traffic_source.source",
    "medium": "traffic_source.medium",
    "campaign": "traffic_source.name",
    "transaction_id": _TRANSACTION_ID,
    "order_id": f"IF({is_in(_TRANSACTION_ID, ['', NOT_SET])}, NULL, {_TRANSACTION_ID})",
    "integer_value": param("event_params", "value", "int"),
    "join_key": urls.join_key(_PARAM_EXPRS["page_location"]),
    "page_path": urls.page_path(_PARAM_EXPRS["page_location"]),
}

# SQL expressions over one element of ``items``, which must be aliased as ``item``.
ITEM_SKU = param("item.item_params", "item_sku", "int")
ITEM_ATTRIBUTES = {
    "item_sku": f"string({ITEM_SKU})",
    "product_class": "item.item_category",
    "super_class": "item.item_variant",
    "line_of_business": param("item.item_params", "line_of_business", "string"),
    "item_catalog": param("item.item_params", "item_catalog", "string"),
}


def select_fields(events: DataFrame, /, *names: str, **aliases: str) -> DataFrame:
    """Project nested events to flat columns.

    Positional names are columns or keys of ``FIELDS``. Keyword arguments alias such a field or an
    expression over the nested event, as in ``date="event_day"``.
    """
    projections = {name: name for name in names} | aliases
    return events.selectExpr(
        *(f"{FIELDS.get(sql, sql)} AS {name}" for name, sql in projections.items())
    )


def filter_daily_shards(
    events: DataFrame, shard_range: DateRange | None = None
) -> DataFrame:
    """Filter to final daily shards. Comparing strings enables partition and row group pruning."""
    if shard_range:
        events = events.filter(
            f"shard BETWEEN '{shard_range.first:%Y%m%d}' AND '{shard_range.last:%Y%m%d}'"
        )
    return events.filter(f"{FIELDS['shard_day']} IS NOT NULL")


def filter_events(
    events: DataFrame,
    *,
    host: str | None = None,
    names: Iterable[str] | None = None,
    having: Iterable[str] = (),
) -> DataFrame:
    """Filter events by ``host`` and event ``names``, requiring non-null ``having`` fields."""
    conditions = [] if host is None else [f"{FIELDS['hostname']} = {quote(host)}"]
    if names is not None:
        conditions.append(is_in("event_name", names))
    conditions += [f"{FIELDS.get(field, field)} IS NOT NULL" for field in having]
    return events.filter(" AND ".join(conditions) or "true")


def timed_session_events(
    events: DataFrame, names: Iterable[str] | None = None
) -> DataFrame:
    """Return events with a timestamp and session key, so they can be ordered within a session."""
    return filter_events(
        events, names=names, having=["event_timestamp", *SESSION_COLUMNS]
    )


def timed_user_events(
    events: DataFrame, names: Iterable[str] | None = None
) -> DataFrame:
    """Return events with a timestamp and user ID, so they can be ordered per user."""
    return filter_events(
        events, names=names, having=["event_timestamp", "user_pseudo_id"]
    )


def extract_params(
    events: DataFrame, param_types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Add a column per parameter key, and a ``has_repeated_key`` flag.

    A key that collides with an existing column, such as the traffic ``source``, gets the prefix
    ``param_``. For duplicate keys the first entry is used, or the job fails if ``strict`` is set.
    """
    lookup = strict_param if strict else param
    param_exprs = {}
    used_names = {"has_repeated_key", *map(str.lower, events.columns)}
    for key, value_type in param_types.items():
        name = key
        while name.lower() in used_names:
            name = f"param_{name}"
        used_names.add(name.lower())
        param_exprs[name] = lookup("event_params", key, value_type)
    has_duplicates = (
        " OR ".join(has_duplicate_key("event_params", key) for key in param_types)
        or "false"
    )
    return events.withColumns(columns(**param_exprs, has_repeated_key=has_duplicates))


def with_session_key(events: DataFrame, date_field: str = "event_day") -> DataFrame:
    """Add ``session_id`` and ``date``, taken from either ``event_day`` or ``shard_day``."""
    return events.withColumns(
        columns(date=FIELDS[date_field], session_id=FIELDS["session_id"])
    )


def with_traffic_source(events: DataFrame) -> DataFrame:
    """Add ``source``, ``medium`` and ``campaign``."""
    return events.withColumns(
        columns(**{name: FIELDS[name] for name in TRAFFIC_COLUMNS})
    )


def flatten_items(df: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item. Rows without items are kept with null item columns."""
    other_columns = [name for name in df.columns if name != "items"]
    return df.selectExpr(
        *other_columns, "posexplode_outer(items) AS (item_index, item)"
    ).select(
        *other_columns,
        *aliased_columns(
            item_position="item_index + 1",
            **ITEM_ATTRIBUTES,
            price="item.price",
            quantity="item.quantity",
        ),
    )


def explode_item_skus(df: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item with a numeric SKU, dropping items without one."""
    other_columns = [name for name in df.columns if name != "items"]
    items = df.selectExpr(*other_columns, "explode(items) AS item")
    return items.select(*other_columns, *aliased_columns(item_sku=ITEM_SKU)).filter(
        "item_sku IS NOT NULL"
    )
