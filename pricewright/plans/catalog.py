"""Catalog validation and incremental updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.functions.columns import any_of, field, is_missing
from pricewright.functions.numbers import DIGITS_PATTERN
from pricewright.operators import joins, validation
from pricewright.operators.history import field_changes, latest_per_key
from pricewright.operators.projection import field_names
from pricewright.session import new_shared_path
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.tables import read_table

REQUIRED_COLUMNS = """
    id bigint, name string, digital boolean, type_line string, card_faces void, cmc double,
    power string, toughness string, colors array<string>, color_identity array<string>,
    keywords array<string>, legalities map<string, string>, rarity string, edhrec_rank bigint,
    prices struct<eur: string>
"""


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Count violations of the price job's data quality rules; raise if the schema is invalid."""
    validation.require_columns(catalog, REQUIRED_COLUMNS)

    def has_nulls(name: str) -> Column:
        return F.col(name).isNull() | F.exists(name, lambda element: element.isNull())

    def has_unknown_color(name: str) -> Column:
        return F.exists(name, lambda color: ~color.isin(*cards.COLORS))

    statuses = [
        field(catalog, "legalities", name)
        for name in field_names(catalog, "legalities")
    ]
    required = ("name", "digital", "type_line", "legalities", "cmc")
    violation_conditions = {
        **{f"{name}_missing": is_missing(catalog, name) for name in required},
        "price_unreadable": cards.price_text().isNotNull() & cards.price().isNull(),
        "power_not_digits": ~F.col("power").rlike(DIGITS_PATTERN),
        "toughness_not_digits": ~F.col("toughness").rlike(DIGITS_PATTERN),
        "list_missing": any_of(
            map(has_nulls, ["colors", "color_identity", "keywords"])
        ),
        "color_unknown": any_of(map(has_unknown_color, ["colors", "color_identity"])),
        "status_unknown": any_of(
            ~status.isin(*cards.LEGALITY_STATUSES) for status in statuses
        ),
    }
    return validation.count_rule_violations(catalog, violation_conditions, "id").union(
        validation.count_uniqueness_violations(catalog, "name_shared", "name", "id")
    )


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price job's schema and data quality checks on the catalog before training."""
    return validate_catalog(cards.read_cards(spark, data_dir))


def apply_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalog with each card's latest insert, update or delete applied."""
    return cards.filter_non_deleted(_merge_latest_versions(catalog, updates)).select(
        *catalog.columns
    )


def _merge_latest_versions(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each card's latest version, including tombstones. Only the updates are aggregated."""
    latest = latest_per_key(
        _updates_to_versions(updates, catalog.columns), ["id"], cards.UPDATE_ORDER
    )
    updated_ids = updates.select(F.col("card_id").alias("id")).distinct()
    unchanged = catalog.join(updated_ids, "id", "left_anti").withColumn(
        "is_deleted", F.lit(False)
    )
    return latest.unionByName(unchanged, allowMissingColumns=True)


def _updates_to_versions(updates: DataFrame, card_columns: list[str]) -> DataFrame:
    columns = dict.fromkeys([*card_columns, *cards.UPDATE_ORDER, "is_deleted"])
    return updates.withColumnRenamed("card_id", "id").select(*columns)


def merge_catalog(
    path: str, updates: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Upsert a batch of updates into the table at ``path`` and return its non-deleted cards.

    ``catalog`` seeds the table on the first run and is not read afterwards. Deletes are kept as
    tombstones so that an older, late-arriving update cannot restore a deleted card.
    """
    table = KeyedTable(updates.sparkSession, path, ["id"], cards.UPDATE_ORDER)
    if table.exists() or catalog is None:
        table.upsert(_updates_to_versions(updates, table.read().columns))
    else:
        table.upsert(_merge_latest_versions(catalog, updates), unique=True)
    return cards.filter_non_deleted(table.read()).drop("is_deleted")


def reseed_catalog(path: str, catalog: DataFrame) -> None:
    """Sync the stored cards that have never received an update with a newer ``catalog``.

    Rows are compared by hash, and only those that were added, changed or removed are written.
    """
    table = KeyedTable(catalog.sparkSession, path, ["id"], cards.UPDATE_ORDER)
    if not table.exists():
        return
    row_hash = F.xxhash64(F.to_json(F.struct(*catalog.columns))).alias("digest")
    stored = table.read()
    is_seed_row = F.col("update_id").isNull()
    seeded = cards.filter_non_deleted(stored.filter(is_seed_row)).select("id", row_hash)
    diff = catalog.select("id", row_hash).join(seeded, ["id", "digest"], "left_anti")
    diff = diff.join(stored.filter(~is_seed_row), "id", "left_anti")
    changed = catalog.join(diff, "id", "left_semi").withColumn(
        "is_deleted", F.lit(False)
    )
    removed = seeded.join(catalog, "id", "left_anti").select(
        "id", F.lit(True).alias("is_deleted")
    )
    upserts = stored.limit(0).unionByName(changed, allowMissingColumns=True)
    table.upsert(upserts.unionByName(removed, allowMissingColumns=True), unique=True)


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all updates into a copy of the catalog and label each card kept, updated or inserted.

    The copy is stored at ``<output>/catalog`` and retains updates from earlier runs.
    """
    path = f"{output or new_shared_path(spark, 'catalog')}/catalog"
    catalog = cards.read_cards(spark, data_dir)
    reseed_catalog(path, catalog)
    merged = merge_catalog(path, read_table(spark, data_dir, "card_updates"), catalog)
    unchanged = merged.filter(F.col("update_id").isNull()).withColumn(
        "origin", F.lit("kept")
    )
    existing = catalog.select("id", F.lit("updated").alias("origin"))
    changed = merged.filter(F.col("update_id").isNotNull()).join(existing, "id", "left")
    return unchanged.unionByName(changed.fillna("inserted", ["origin"])).select(
        "id",
        "origin",
        "update_id",
        "name",
        "type_line",
        "rarity",
        "edhrec_rank",
        "prices.eur",
    )


def legality_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a card's legality, since each can affect its features and price."""
    updates = cards.filter_non_deleted(read_table(spark, data_dir, "card_updates"))
    updated = updates.select("update_id", "card_id", "changed_at", "legalities")
    initial = cards.read_cards(spark, data_dir).select(
        F.col("id").alias("card_id"), "legalities"
    )
    initial = initial.join(updated.select("card_id").distinct(), "card_id", "left_semi")
    # Catalog rows get a null changed_at, so they sort before the updates.
    versions = updated.unionByName(initial, allowMissingColumns=True)
    changes = field_changes(versions, "legalities", ["card_id"], cards.UPDATE_ORDER)
    return changes.withColumnsRenamed(
        {
            "field_name": "format_name",
            "old_value": "old_status",
            "new_value": "new_status",
        }
    )


def join_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join updates to catalog cards by name and return the prices from both sides."""
    updates = read_table(spark, data_dir, "card_updates").select(
        "name",
        "update_id",
        F.col("card_id").alias("update_card_id"),
        cards.price_text().alias("update_eur"),
    )
    catalog = cards.read_cards(spark, data_dir).select(
        "name", F.col("id").alias("catalog_id"), cards.price_text().alias("catalog_eur")
    )
    return joins.join_on_key(updates, catalog, "name").select(
        "name", "update_id", "update_card_id", "catalog_id", "update_eur", "catalog_eur"
    )
