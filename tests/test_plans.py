"""Physical-plan properties that matter at scale."""

import pytest

from laurel import jobs
from laurel.plans import catalog, rankings
from laurel.sources.tables import Catalogue

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cat(spark, data_root):
    return Catalogue.read(spark, f"{data_root}/sf0.01")


LAZY_QUERIES = [
    "edition_summary", "edition_winners", "category_history", "category_detail", "category_editions",
    "category_edition_nominations", "works_list", "works_list_by_title", "work_detail", "entities_list",
    "entity_detail", "nomination_links", "nomination_detail", "nominations_list", "ordinal_labels",
    "parse_nominee_names", "nomination_display_labels", "most_awarded_works", "perfect_works",
    "most_snubbed_works", "most_nominated_companies", "win_rate", "never_won_entities",
    "common_first_names", "widest_winners", "widest_winners_by_name", "title_length_pairs",
    "name_search", "country_detail", "category_winner_history", "explode_nominees", "load_works", "load_editions",
    "decode_sentinels", "sheet_profile", "drop_repeated_sheet_rows", "validate_sheet",
    "catalogue_integrity_check", "sheet_catalogue_changes", "work_scores", "entity_scores",
    "entity_timeline", "edition_category_matrix", "category_label_spans", "category_gaps",
    "shared_wins", "winning_streaks", "first_win_lag", "category_top_winners", "co_nominee_pairs",
    "entity_homonyms", "approx_distinct_nominees", "nomination_count_quantiles",
    "heavy_hitter_entities", "country_canonical_names", "entity_collaborator_top", "edition_newcomers",
    "work_category_spread", "outdated_country_names", "category_newcomer_wins",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_in_the_plan(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert not any(node in text for node in PYTHON_NODES), text


def test_work_rankings_scan_nominations_once(cat):
    for df in (rankings.most_awarded_works(cat), rankings.perfect_works(cat),
               rankings.most_snubbed_works(cat)):
        text = plan(df)
        assert text.count("nomination.parquet") == 1, text


def test_top_k_is_a_take_ordered(cat):
    assert "TakeOrderedAndProject" in plan(rankings.win_rate(cat))
    text = plan(rankings.title_length_pairs(cat))
    assert text.count("TakeOrderedAndProject") == 2


def test_top_k_per_group_limits_before_the_shuffle(spark, data_root):
    text = plan(jobs.category_top_winners(spark, f"{data_root}/sf0.01"))
    assert text.count("WindowGroupLimit") == 2, text


def test_filters_and_columns_reach_the_scan(cat):
    text = plan(catalog.work_detail(cat, "tt0000000007"))
    assert "PushedFilters: [IsNotNull(film_id), EqualTo(film_id,tt0000000007)]" in text
    text = plan(rankings.name_search(cat))
    assert "GreaterThanOrEqual(edition_id,20)" in text and "LessThanOrEqual(edition_id,35)" in text
    text = plan(catalog.edition_winners(cat))
    assert "EqualNullSafe(won,1.0)" in text or "EqualTo(won,1.0)" in text
    text = plan(rankings.most_awarded_works(cat))
    assert "ReadSchema: struct<film_id:string,won:string>" in text


def test_entity_scores_aggregate_before_the_entity_join(cat):
    from laurel.plans.analytics import entity_scores
    text = plan(entity_scores(cat))
    # The top join meets the per-entity aggregate; the entity scan is not under any aggregate.
    assert text.index("Join") < text.index("HashAggregate")
    assert text.index("entity.parquet") > text.rindex("HashAggregate")


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_repeated_steps_do_not_read_tables_again(spark, data_root, limit):
    """Also where nothing is broadcast: the sheet and the catalogue are read twice at most."""
    folder = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        for name in ("load_nominations", "load_nomination_links", "resolve_entities", "edition_winners"):
            text = plan(getattr(jobs, name)(spark, folder))
            for table in ("award_sheet", "nomination", "nomination_entity", "entity", "film"):
                assert text.count(f"/{table}.parquet") <= 2, (name, table)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
