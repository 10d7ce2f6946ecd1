"""Build a catalog of items with images from a knowledge graph dump.

``triples`` has the columns ``subj``, ``pred``, ``obj`` and, for labels, ``lang``. An entity belongs to a class if
it reaches that class through any number of instance-of edges followed by any number of subclass-of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from picturemill.operators.downloads import with_file_names
from picturemill.operators.graph import shortest_paths
from picturemill.operators.grouping import attach, first_rows
from picturemill.scratch import materialize

# Knowledge graph ids for the root class (pastries) and the properties that the catalog uses.
ROOT_CLASS = "Q477248"
INSTANCE_OF = "P31"
SUBCLASS_OF = "P279"
IMAGE = "P18"
ORIGIN_COUNTRY = "P495"
LABEL = "label"
LANGUAGE = "en"


def filter_triples(triples: DataFrame, *predicates: str) -> DataFrame:
    return triples.filter(col("pred").isin(*predicates) & col("obj").isNotNull())


def get_entity_labels(triples: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Return ``entity, label`` in ``language``, keeping the lexicographically smallest label per entity."""
    label_triples = filter_triples(triples, LABEL).filter(col("lang") == language)
    return label_triples.groupBy(col("subj").alias("entity")).agg(
        F.min("obj").alias("label")
    )


def _downward_edges(triples: DataFrame) -> DataFrame:
    """Return edges from each class to its subclasses (phase 0) and instances (phase 1)."""
    return filter_triples(triples, INSTANCE_OF, SUBCLASS_OF).selectExpr(
        "obj AS source", "subj AS target", f"int(pred = '{INSTANCE_OF}') AS phase"
    )


def class_closure(triples: DataFrame, root: str = ROOT_CLASS) -> DataFrame:
    """Return every entity under ``root`` with its hop count and whether it is reachable by subclass edges alone."""
    seed = triples.sparkSession.sql(
        "SELECT * FROM VALUES (:root, 0, 0) AS seed(node, phase, hops)", {"root": root}
    )
    return (
        shortest_paths(seed, _downward_edges(triples))
        .groupBy(col("node").alias("entity"))
        .agg(F.min("hops").alias("hops"), (F.min("phase") == 0).alias("is_subclass"))
    )


def match_pattern(triples: DataFrame, members: DataFrame) -> DataFrame:
    """Return distinct ``item, url, country`` rows for members that have both an image and an origin country."""
    images = (
        filter_triples(triples, IMAGE)
        .selectExpr("subj AS item", "obj AS url")
        .distinct()
    )
    countries = (
        filter_triples(triples, ORIGIN_COUNTRY)
        .selectExpr("subj AS item", "obj AS country")
        .distinct()
    )
    return attach(
        images, members.selectExpr("entity AS item"), ["item"], "left_semi"
    ).join(countries, "item")


def attach_labels(
    matches: DataFrame,
    triples: DataFrame,
    country_labels: DataFrame,
    language: str = LANGUAGE,
) -> DataFrame:
    """Add item and country labels to each match, falling back to the id when a label is missing."""
    country_names = country_labels.filter(col("lang") == language).select(
        "country", "country_name"
    )
    with_labels = attach(
        matches,
        get_entity_labels(triples, language).toDF("item", "label"),
        ["item"],
        "left",
    )
    return with_labels.join(country_names, "country", "left").selectExpr(
        *matches.columns,
        "coalesce(label, item) AS item_label",
        "coalesce(country_name, country) AS country_label",
    )


def build_catalog(
    triples: DataFrame,
    country_labels: DataFrame,
    root: str = ROOT_CLASS,
    language: str = LANGUAGE,
) -> DataFrame:
    """Return one labelled row per (item, image, origin country) for the items under ``root``."""
    return attach_labels(
        match_pattern(triples, class_closure(triples, root)),
        triples,
        country_labels,
        language,
    )


def sample_catalog(catalog: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` catalog rows in a deterministic order."""
    return first_rows(catalog, ["item", "url", "country"], n)


def find_catalog_gaps(
    triples: DataFrame, root: str = ROOT_CLASS, language: str = LANGUAGE
) -> DataFrame:
    """Return the entities under ``root`` that are missing an image, a country or a label."""
    property_counts = (
        filter_triples(triples, IMAGE, ORIGIN_COUNTRY, LABEL)
        .filter((col("pred") != LABEL) | (col("lang") == language))
        .selectExpr("subj AS entity", "pred", "obj")
        .distinct()
        .groupBy("entity")
        .agg(
            *(
                count_if(col("pred") == predicate)
                for predicate in (IMAGE, ORIGIN_COUNTRY, LABEL)
            )
        )
        .toDF("entity", "n_images", "n_countries", "n_labels")
    )
    return (
        class_closure(triples, root)
        .join(property_counts, "entity", "left")
        .fillna(0)
        .selectExpr(
            "entity",
            "n_images",
            "n_countries",
            "n_labels > 0 AS has_label",
            "n_images > 0 AND n_countries > 0 AS in_catalog",
        )
        .filter("NOT (has_label AND in_catalog)")
    )


def class_counts(triples: DataFrame, root: str = ROOT_CLASS) -> DataFrame:
    """Count the distinct members, images and origin countries of every class under ``root``."""
    subclass_triples = triples.filter(col("pred") == SUBCLASS_OF)
    classes = materialize(class_closure(subclass_triples, root).select("entity"))
    seeds = classes.selectExpr(
        "entity AS class_id", "entity AS node", "0 AS phase", "0 AS hops"
    )
    members = shortest_paths(seeds, _downward_edges(triples)).selectExpr(
        "class_id", "node AS subj"
    )
    properties = members.join(
        filter_triples(triples, IMAGE, ORIGIN_COUNTRY), "subj"
    ).select("class_id", "pred", "obj")
    return (
        properties.unionByName(
            members.selectExpr("class_id", "'member' AS pred", "subj AS obj")
        )
        .distinct()
        .groupBy("class_id")
        .agg(
            *(
                count_if(col("pred") == predicate)
                for predicate in ("member", IMAGE, ORIGIN_COUNTRY)
            )
        )
        .toDF("class_id", "n_members", "n_images", "n_countries")
    )


def category_tags(
    triples: DataFrame, records: DataFrame, language: str = LANGUAGE
) -> DataFrame:
    """Tag each image in ``records`` with the labels of all ancestor classes of the items it shows."""
    urls = with_file_names(
        filter_triples(triples, IMAGE).selectExpr("subj AS source", "obj AS url")
    )
    image_items = (
        urls.join(records, "image_id", "left_semi")
        .select("image_id", "source")
        .distinct()
    )
    upward_edges = filter_triples(triples, INSTANCE_OF, SUBCLASS_OF).selectExpr(
        "subj AS source", "obj AS target", f"int(pred = '{SUBCLASS_OF}') AS phase"
    )
    # Items far outnumber their parents, so start the traversal from the parents.
    parents = materialize(
        image_items.join(upward_edges.distinct(), "source").selectExpr(
            "image_id", "source AS item", "target AS parent", "phase AS via"
        )
    )
    seeds = parents.selectExpr(
        "parent", "via", "parent AS node", "via AS phase", "1 AS hops"
    ).distinct()
    ancestors = (
        shortest_paths(materialize(seeds), upward_edges)
        .groupBy("parent", "via", col("node").alias("category"))
        .agg(F.min("hops").alias("hops"))
    )
    image_categories = (
        parents.join(ancestors, ["parent", "via"])
        .filter("category != item")
        .groupBy("image_id", "category")
        .agg(F.min("hops").alias("hops"))
    )
    image_tags = attach(
        image_categories,
        get_entity_labels(triples, language).toDF("category", "tag"),
        ["category"],
    )
    return image_tags.select("image_id", "category", "tag", "hops")
