"""Find businesses that share a category and are within walking distance of each other.

Sites in each grid cell are grouped into blocks, with smaller blocks in denser cells. A block entirely
within the search radius contributes its pre-aggregated count. Only blocks that cross the radius
boundary or may contain the nearest competitor are expanded and compared site by site.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    cbrt,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    nvl2,
    posexplode,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)

from starledger.functions import geo
from starledger.functions.text import list_entries
from starledger.operators.dedup import digest
from starledger.operators.filters import filter_not_null
from starledger.operators.joins import balanced_join, tiled_join
from starledger.workspace import materialize

SHORT_WALK_METRES = 250.0


def _group_sites_into_pools(businesses: DataFrame) -> DataFrame:
    """Return each business's distinct sites (coordinates and categories) with a `pool` grouping key.

    Single-site businesses with an identical site have the same competitors and share a pool, so a
    million listings at one default coordinate are compared only once. A multi-site business is
    flagged as `scattered` and gets its own pool.
    """
    categories = sort_array(array_distinct(list_entries("categories")))
    sites = (
        filter_not_null(businesses, "business_id")
        .filter(geo.is_valid_coordinate(col("latitude"), col("longitude")))
        .select("business_id", "latitude", "longitude", categories.alias("categories"))
        .distinct()
    )
    multi_site_businesses = (
        sites.groupBy("business_id")
        .agg((count("*") > 1).alias("scattered"))
        .filter("scattered")
    )
    is_multi_site = col("scattered").isNotNull()
    pool_key = when(is_multi_site, to_json(struct("business_id"))).otherwise(
        to_json(struct("latitude", "longitude", "categories"))
    )
    return balanced_join(
        sites, multi_site_businesses, ["business_id"], "left"
    ).withColumns({"scattered": is_multi_site, "pool": digest(pool_key)})


def _explode_site_categories(sites: DataFrame, reach: float) -> DataFrame:
    """Explode each pool's sites to one row per category, and assign a grid `cell` and a `block` within it.

    Sites that share several categories are counted only under the first, so all sites in a block have
    the same `earlier` categories. Multi-site pools get separate blocks so they can be deduplicated.
    """
    site_categories = (
        sites.groupBy("pool", "scattered", "latitude", "longitude", "categories")
        .agg(count("*").alias("members"))
        .select("*", posexplode("categories").alias("position", "category"))
        .select(
            "category",
            "pool",
            "scattered",
            "members",
            geo.point(col("latitude"), col("longitude")).alias("point"),
            F.slice("categories", 1, col("position")).alias("earlier"),
            when(
                col("scattered"), struct("pool", "latitude", "longitude", "categories")
            ).alias("apart"),
        )
        .withColumn("cell", geo.grid_cell(col("point"), reach))
    )
    # The cube root balances the number of blocks against the number of sites in the expanded blocks.
    group_keys = ["category", "earlier", "cell"]
    cell_divisions = site_categories.groupBy(*group_keys).agg(
        ceil(cbrt(3 * count("*"))).alias("divisions")
    )
    fine_cell = geo.grid_cell(col("point"), reach, col("divisions")).alias("fine_cell")
    block_id = digest(to_json(struct(*group_keys, fine_cell, "apart")))
    return (
        balanced_join(site_categories, cell_divisions, group_keys)
        .withColumn("block", block_id)
        .drop("divisions", "apart")
    )


def _summarise_blocks(site_categories: DataFrame) -> DataFrame:
    """Compute each block's bounding box, site count and member count, plus the pool of single-site blocks."""
    competitor_sites = site_categories.withColumnsRenamed(
        {"earlier": "rival_earlier", "block": "rival_block"}
    )
    return competitor_sites.groupBy(
        "category", "cell", "rival_earlier", "rival_block"
    ).agg(
        geo.bounding_box(col("point")).alias("box"),
        count("*").alias("sites"),
        F.sum("members").alias("block_members"),
        when(count("*") == 1, F.min("pool")).alias("block_pool"),
        bool_or("scattered").alias("block_scattered"),
    )


def _join_candidate_blocks(
    site_categories: DataFrame, blocks: DataFrame, reach: float
) -> DataFrame:
    """Join each site-category row to the blocks that may contain competitors.

    A block entirely within the search radius provides a competitor count (`others`) and an upper bound
    on `nearest`. A block is marked for expansion (`to_open`) if it crosses the radius boundary or is
    closer than the farthest corner of the site's own block.
    """
    min_sq_distance, max_sq_distance = geo.squared_chord_bounds_to_box(
        col("point"), col("box")
    )
    own_blocks = blocks.filter("sites > 1").selectExpr("rival_block AS block", "box")
    own_block_bound = when(isnotnull("box"), max_sq_distance)
    query_sites = balanced_join(
        site_categories, own_blocks, ["block"], "left"
    ).withColumn("own_far", own_block_bound)
    query_cells = query_sites.drop("box").withColumn(
        "cell", explode(geo.neighbouring_grid_cells(col("point"), reach))
    )
    competitor_count = expr(
        "block_members - int(block = rival_block OR pool <=> block_pool)"
    )
    needs_expansion = "sites > 1 AND (NOT whole OR own_far IS NULL OR near <= own_far)"
    return (
        tiled_join(query_cells, blocks, ["category", "cell"])
        .withColumns(
            {
                "near": min_sq_distance,
                "far": max_sq_distance,
                "others": competitor_count,
            }
        )
        .filter(
            (col("near") <= reach * reach)
            & expr("others > 0 AND NOT arrays_overlap(earlier, rival_earlier)")
        )
        .withColumn(
            "whole", (col("far") <= reach * reach) & expr("sites = 1 OR NOT scattered")
        )
        .selectExpr(
            "pool",
            "if(scattered OR block_scattered, block_pool, NULL) AS met_again",
            f"if({needs_expansion}, struct(rival_block, scattered, point, whole, near), NULL) AS to_open",
            "if(whole, others, 0) AS others",
            "if(whole, far, NULL) AS nearest",
        )
    )


def _aggregate_competitors(matches: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate each pool's competitor count and minimum distance, deduplicating on `met_again`.

    Only matches involving a multi-site pool can be duplicated. All other matches are summed map-side
    rather than shuffled individually.
    """
    competitor_count = nvl2("met_again", F.max("others"), F.sum("others")).alias(
        "others"
    )
    return matches.groupBy("pool", "met_again", *extra_keys).agg(
        competitor_count, F.min("nearest").alias("nearest")
    )


def _join_candidate_sites(
    site_categories: DataFrame, block_matches: DataFrame, reach: float
) -> DataFrame:
    """Return site-level matches for blocks that were not counted in full or may contain a closer competitor."""
    nearest_bounds = block_matches.groupBy("pool").agg(F.min("nearest").alias("so_far"))
    candidate_blocks = filter_not_null(block_matches, "to_open").select(
        "pool", "to_open.*"
    )
    blocks_to_expand = (
        balanced_join(candidate_blocks, nearest_bounds, ["pool"])
        .filter("NOT whole OR near < so_far")
        .drop("near", "so_far")
    )
    competitor_sites = site_categories.selectExpr(
        "block AS rival_block", "pool AS rival_pool", "point AS rival_point", "members"
    )
    return (
        tiled_join(blocks_to_expand, competitor_sites, ["rival_block"])
        .withColumn(
            "nearest", geo.squared_chord_distance(col("point"), col("rival_point"))
        )
        .withColumn("others", expr("members - int(pool = rival_pool)"))
        .filter((col("nearest") <= reach * reach) & (col("others") > 0))
        .selectExpr(
            "pool",
            "if(scattered, rival_pool, NULL) AS met_again",
            "if(whole, 0, others) AS others",
            "nearest",
        )
    )


def nearby_competitors(
    businesses: DataFrame, metres: float = SHORT_WALK_METRES
) -> DataFrame:
    """Count each business's same-category competitors within `metres` and find the distance to the nearest.

    Businesses without an ID or valid coordinates are excluded.
    """
    sites = materialize(_group_sites_into_pools(businesses))
    reach = geo.arc_to_chord(metres)
    site_categories = materialize(_explode_site_categories(sites, reach))
    block_matches = materialize(
        _aggregate_competitors(
            _join_candidate_blocks(
                site_categories, materialize(_summarise_blocks(site_categories)), reach
            ),
            "to_open",
        )
    )
    matches = block_matches.drop("to_open").union(
        _join_candidate_sites(site_categories, block_matches, reach)
    )
    pool_stats = (
        _aggregate_competitors(matches)
        .groupBy("pool")
        .agg(F.sum("others").alias("others"), F.min("nearest").alias("nearest"))
    )
    return balanced_join(
        sites.select("pool", "business_id").distinct(), pool_stats, ["pool"], "left"
    ).select(
        "business_id",
        coalesce("others", lit(0)).alias("competitors"),
        geo.chord_to_arc(sqrt("nearest")).alias("nearest_metres"),
    )
