"""Entry points: one function ``(spark, data_dir) -> DataFrame`` per question.

Each reads the tables it needs from ``data_dir`` (one Parquet file or folder
per table, named after the table) and runs its question with the default
parameters. Jobs that write tables put them under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.plans import (analytics, catalog, countries, export, incremental, load, maintenance, network,
                          prediction, publishing, quality, rankings, search, strength)
from laurel.session import stored, work_dir
from laurel.sources.tables import Catalogue, read_country_renames, read_sheet


def _cat(spark: SparkSession, data_dir: str) -> Catalogue:
    return Catalogue.read(spark, data_dir)


# Listings and detail views.
def edition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editions with their number of category editions and of nominations."""
    return catalog.edition_summary(_cat(spark, data_dir))


def edition_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edition's winners per category edition, with winning works and entities."""
    return catalog.edition_winners(_cat(spark, data_dir))


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category with its distinct labels and the edition it first appeared in."""
    return catalog.category_history(_cat(spark, data_dir))


def category_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One category's label in every edition it appeared in."""
    return catalog.category_detail(_cat(spark, data_dir))


def category_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category edition with its canonical category and the edition's ordinal."""
    return catalog.category_editions(_cat(spark, data_dir))


def category_edition_nominations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nominations of one category edition with work, display name, entities and outcome."""
    return catalog.category_edition_nominations(_cat(spark, data_dir))


def works_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nominated work with its first edition and number of nominations."""
    return catalog.works_list(_cat(spark, data_dir))


def works_list_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominated works grouped by exact title, merging works that share a title."""
    return catalog.works_list_by_title(_cat(spark, data_dir))


def work_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One work's nominations with edition, category label, entities and outcome."""
    return catalog.work_detail(_cat(spark, data_dir))


def entities_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity with its name and the comma-separated parts of the name."""
    return catalog.entities_list(_cat(spark, data_dir))


def entity_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entity's nominations (those with a known film) with label, work and edition."""
    return catalog.entity_detail(_cat(spark, data_dir))


def nomination_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored nomination-to-entity link as it is, dangling ones included."""
    return catalog.nomination_links(_cat(spark, data_dir))


def nomination_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything about one nomination: fields, label, work, entities, parsed names, flags."""
    return catalog.nomination_detail(_cat(spark, data_dir))


def nominations_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominations with a known work and known entities, with label, entity ids and outcome."""
    return catalog.nominations_list(_cat(spark, data_dir))


def ordinal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edition with its English ordinal label, e.g. 21ST."""
    return catalog.ordinal_labels(_cat(spark, data_dir))


def parse_nominee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each nomination's display name split into the nominee names it lists."""
    return catalog.parse_names(_cat(spark, data_dir))


def nomination_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display texts of every nomination: status, who is shown, names-with-title label."""
    return catalog.nomination_display_labels(_cat(spark, data_dir))


# Rankings.
def most_awarded_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works that won at least ``min_wins`` times, with wins and nominations."""
    return rankings.most_awarded_works(_cat(spark, data_dir))


def perfect_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works that won every one of their (at least ``min_nominations``) nominations."""
    return rankings.perfect_works(_cat(spark, data_dir))


def most_snubbed_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ``k`` works by nominations lost."""
    return rankings.most_snubbed_works(_cat(spark, data_dir))


def most_nominated_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ``k`` companies (id starts with ``prefix``, any case) by nominations, with a win."""
    return rankings.most_nominated_companies(_cat(spark, data_dir))


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ``k`` entities by wins with nominations and the percentage won."""
    return rankings.win_rate(_cat(spark, data_dir))


def never_won_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ``k`` entities by nominations among those that never won."""
    return rankings.never_won_entities(_cat(spark, data_dir))


def common_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common first names among entities, leaving out words that begin company names."""
    return rankings.common_first_names(_cat(spark, data_dir))


def widest_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ``k`` entities by the number of different categories they won in."""
    return rankings.widest_winners(_cat(spark, data_dir))


def widest_winners_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ``k`` names by distinct categories won, merging entities that share a name."""
    return rankings.widest_winners_by_name(_cat(spark, data_dir))


def title_length_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` longest titles paired rank by rank with the ``k`` shortest."""
    return rankings.title_length_pairs(_cat(spark, data_dir))


def name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of entities whose name contains ``text`` (any case), in an edition range."""
    return rankings.name_search(_cat(spark, data_dir))


# The country award.
def country_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with nominations and wins in the country award, variants merged."""
    return countries.country_medals(_cat(spark, data_dir))


def country_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country-award name with the country group it is merged into."""
    return countries.country_alias_map(_cat(spark, data_dir))


def country_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merged country and edition: nominations and wins in the country award."""
    return countries.country_timeline(_cat(spark, data_dir))


def country_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One country's nominations in the country award (exact name, no merging)."""
    return countries.country_detail(_cat(spark, data_dir))


# The sheet load, step by step and whole.
def _sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheet(spark, f"{data_dir.rstrip('/')}/award_sheet.parquet")


def _nominees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nominee position of the sheet, split once and written for repeated use."""
    return stored(load.explode_nominees(_sheet(spark, data_dir)), "nominees")


def load_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edition per ceremony with the year text of its first row; year labels unique."""
    return load.load_editions(_sheet(spark, data_dir))


def load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (canonical_category, class) pairs numbered by first sheet row."""
    return load.load_categories(load.category_keys(_sheet(spark, data_dir)))


def load_category_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's label in each ceremony, numbered by first appearance."""
    keys = load.category_keys(_sheet(spark, data_dir))
    return load.load_category_editions(load.category_edition_keys(keys, load.load_categories(keys)))


def load_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film id with the title of its first sheet row (rows with film and id)."""
    return load.load_works(_sheet(spark, data_dir))


def explode_nominees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned (sheet_row, position, name, raw_id) of every nominee of every row."""
    return load.explode_nominees(_sheet(spark, data_dir)).select(
        "sheet_row", "position", "name", "raw_id")


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity table: nominees without id take an earlier same-named entity or a new id."""
    entity, _ = load.resolve_entities(_nominees(spark, data_dir))
    return entity


def load_nominations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per nomination id from its first sheet row, sentinels decoded."""
    sheet = _sheet(spark, data_dir)
    keys = load.category_keys(sheet)
    numbered = stored(load.category_edition_keys(keys, load.load_categories(keys)), "category_editions")
    return load.load_nominations(sheet, keys, numbered)


def load_nomination_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (entity_id, nomination_id) pairs of every nominee position."""
    _, resolved = load.resolve_entities(_nominees(spark, data_dir))
    return load.load_nomination_links(resolved)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows the load drops or cannot fully use, one row per (sheet_row, reason)."""
    sheet = _sheet(spark, data_dir)
    # Written as a table of its own, which is what the caller reads.
    return stored(load.load_rejects(sheet, load.load_editions(sheet)), "load-rejects")


def full_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the sheet, write all eight tables, then publish them together."""
    return publishing.full_catalogue_load(spark, _sheet(spark, data_dir),
                                          work_dir(spark, "catalogue"))


# Checks of the sheet and the stored catalogue.
def decode_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored nominations with 'nan' made NULL and '1.0' flags made booleans."""
    return quality.decode_sentinels(_cat(spark, data_dir))


def sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet column: rows, missing values and distinct non-missing values."""
    return quality.sheet_profile(_sheet(spark, data_dir))


def drop_repeated_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest copy of rows equal in every column but sheet_row."""
    return quality.drop_repeated_sheet_rows(_sheet(spark, data_dir))


def validate_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that break a value rule, load the others and list the problems."""
    sheet = _sheet(spark, data_dir)
    publishing.validated_catalogue_load(spark, sheet, work_dir(spark, "validated"))
    return quality.validate_sheet(sheet)


def catalogue_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dangling reference of the stored catalogue with how many rows carry it."""
    return quality.catalogue_integrity_check(_cat(spark, data_dir))


def sheet_catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each nomination the sheet would load as new, changed or unchanged."""
    return quality.sheet_catalogue_changes(_sheet(spark, data_dir), _cat(spark, data_dir))


# Scorecards, timelines, relations and sketches.
def work_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nominated work: nominations, wins, losses and the span of editions."""
    return analytics.work_scores(_cat(spark, data_dir))


def entity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity with counted links: nominations, wins, rate, categories won, career span."""
    return analytics.entity_scores(_cat(spark, data_dir))


def entity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and edition: counted nominations and wins."""
    return analytics.entity_timeline(_cat(spark, data_dir))


def edition_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition and category: nominations, wins, distinct known works and entities."""
    return analytics.edition_category_matrix(_cat(spark, data_dir))


def category_label_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label a category carried with the span of editions it was used in."""
    return analytics.category_label_spans(_cat(spark, data_dir))


def category_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories skipped in some editions between their first and last appearance."""
    return analytics.category_gaps(_cat(spark, data_dir))


def shared_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category editions with two or more winning nominations."""
    return analytics.shared_wins(_cat(spark, data_dir))


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per winning entity: its longest run of consecutive editions with a win."""
    return analytics.winning_streaks(_cat(spark, data_dir))


def first_win_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per winning entity: editions and nominations before its first win."""
    return analytics.first_win_lag(_cat(spark, data_dir))


def category_top_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the k entities that won it most often (wins desc, entity_id asc)."""
    return analytics.category_top_winners(_cat(spark, data_dir))


def co_nominee_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of entities sharing a nomination, with how often they won together."""
    return analytics.co_nominee_pairs(_cat(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of entities linked through shared nominations."""
    return analytics.collaboration_components(_cat(spark, data_dir))


def entity_homonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed names carried by two or more entity ids."""
    return analytics.entity_homonyms(_cat(spark, data_dir))


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of normalised entity names one edit apart, with the ids behind each."""
    return analytics.near_duplicate_names(_cat(spark, data_dir))


def approx_distinct_nominees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition, a HyperLogLog++ estimate of the distinct entities nominated."""
    return analytics.approx_distinct_nominees(_cat(spark, data_dir))


def nomination_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of nominations per nominated work."""
    return analytics.nomination_count_quantiles(_cat(spark, data_dir))


def heavy_hitter_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity ids holding more than ``threshold`` of all links, with their share."""
    return analytics.heavy_hitter_entities(_cat(spark, data_dir))


def winner_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score nominations of editions 81-96 with a model trained on editions 1-80."""
    return prediction.winner_prediction(_cat(spark, data_dir))


# Jobs that maintain or publish tables.
def incremental_catalogue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half of the sheet, then merge the rest by insert-or-ignore."""
    root = work_dir(spark, "incremental_catalogue", fresh=True)
    return incremental.incremental_catalogue_merge(spark, _sheet(spark, data_dir), root)


def publish_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the listing and ranking views and publish each in its own folder."""
    cat = _cat(spark, data_dir)
    views = {
        "edition_summary": lambda: catalog.edition_summary(cat),
        "most_awarded_works": lambda: rankings.most_awarded_works(cat),
        "perfect_works": lambda: rankings.perfect_works(cat),
        "most_nominated_companies": lambda: rankings.most_nominated_companies(cat),
        "win_rate": lambda: rankings.win_rate(cat),
        "common_first_names": lambda: rankings.common_first_names(cat),
        "most_snubbed_works": lambda: rankings.most_snubbed_works(cat),
        "widest_winners": lambda: rankings.widest_winners(cat),
        "title_length_pairs": lambda: rankings.title_length_pairs(cat),
        "country_medals": lambda: countries.country_medals(cat),
    }
    return publishing.publish_rankings(spark, views, work_dir(spark, "rankings"))


def country_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every country-award name to the country it denotes."""
    return countries.country_canonical_names(_cat(spark, data_dir), read_country_renames(spark, data_dir))


def outdated_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-award nominations under a name that the state had given up by then."""
    return countries.outdated_country_names(_cat(spark, data_dir), read_country_renames(spark, data_dir))


def validated_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine sheet rows that break a value rule, then load the others."""
    return publishing.validated_catalogue_load(spark, _sheet(spark, data_dir),
                                               work_dir(spark, "validated_catalogue"))


def entity_collaborator_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, the k co-nominees it shared most nominations with."""
    return analytics.entity_collaborator_top(_cat(spark, data_dir))


def category_newcomer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: how often first-time nominees win it, against returning ones."""
    return analytics.category_newcomer_wins(_cat(spark, data_dir))


def edition_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition: entities nominated for the first time, and how many of them won then."""
    return analytics.edition_newcomers(_cat(spark, data_dir))


def work_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top k works by the number of distinct categories they were nominated in."""
    return analytics.work_category_spread(_cat(spark, data_dir))


def category_winner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One category's winners edition by edition, with winning works and entities."""
    return catalog.category_winner_history(_cat(spark, data_dir))


# What a search box needs.
def catalogue_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word index of titles, names and nomination texts, laid out by word."""
    return publishing.publish_by_key(spark, search.search_index(_cat(spark, data_dir)), "word", ["kind", "id"],
                                     work_dir(spark, "search_index"))


def name_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the completions of everything a visitor may have typed of a name, laid out by that text."""
    return publishing.publish_by_key(spark, search.name_completions(_cat(spark, data_dir)), "typed", ["position"],
                                     work_dir(spark, "name_completions"))


def citation_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works and entities that the texts of nominations mention by name."""
    return search.citation_mentions(_cat(spark, data_dir))


# Upkeep of the stored catalogue and its way back into a sheet.
def apply_sheet_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stored nominations where the sheet gives other values, and log every value replaced."""
    return maintenance.apply_sheet_corrections(spark, _sheet(spark, data_dir), _cat(spark, data_dir),
                                               work_dir(spark, "corrections"))


def merge_duplicate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge nominees stored under several ids, so that their nominations and wins count together."""
    return maintenance.merge_duplicate_entities(spark, _cat(spark, data_dir), work_dir(spark, "merged_entities"))


def export_award_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored catalogue as one wide award sheet in CSV files."""
    return export.export_award_sheet(spark, _cat(spark, data_dir), work_dir(spark, "exported_sheet"))


# The network of collaborators.
def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shared nominations separate every reachable entity from a given one."""
    return network.collaboration_distance(_cat(spark, data_dir))


def entity_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each entity is among its collaborators."""
    return network.entity_prominence(_cat(spark, data_dir))


def nominee_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominees rated by whom they won against, so that strong rivals count more than weak ones."""
    return strength.nominee_strength(_cat(spark, data_dir))


def publish_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every detail page ahead of time, each view laid out by its key, and publish them together."""
    return publishing.publish_detail_pages(spark, _cat(spark, data_dir), work_dir(spark, "detail_pages"))


def refresh_stored_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add what a newer sheet brings to the stored catalogue and correct what it changes, in one run."""
    return maintenance.refresh_stored_catalogue(spark, _sheet(spark, data_dir), _cat(spark, data_dir),
                                                work_dir(spark, "refreshed_catalogue"))
