"""Fuzzy matching of records that may be the same person but are not linked by phone or email.

Two records are a candidate pair if their names are similar, their birthdays do not conflict, and
they share a birth year or a place. Equi-joins find all such pairs: first similar pairs among the
distinct names, then the records with those names that share a blocking key. A pair's score depends
only on its two records, so it does not change as the data grows.

The search for a visitor's best match does not enumerate all candidate pairs. It compares only one
representative of the customers who would score the same.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    day,
    desc,
    element_at,
    exp,
    explode,
    flatten,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    make_date,
    month,
    overlay,
    posexplode,
    regexp_extract,
    sequence,
    sort_array,
    split,
    struct,
    to_date,
    transform,
    when,
    xxhash64,
)

from feedloom.functions.text import empty_to_null, plain_words
from feedloom.functions.times import parse_day_first_date, parse_local
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.joins import anti_join, semi_join
from feedloom.operators.projection import with_columns_evaluated_once
from feedloom.reports.identity import (
    assign_record_components,
    extract_person_observations,
    split_record_key,
)
from feedloom.session import get_shuffle_partitions, write_scratch
from feedloom.sources.feeds import WALKIN_FORMS, Feeds

WALKIN = "walkin"

# Names within two edits also share a deletion variant of their prefixes, so truncating to this
# length loses no pairs. Full names are compared afterwards.
_MAX_KEY_CHARS = 24
# Matches any birthday or place, including unknown ones.
_WILDCARD = "*"

# Prior log-odds that two records are the same person. Each field comparison adds its weight.
_PRIOR = -4.5
_NAME_WEIGHTS = {"same": 3.0, "typo": 2.0, "middle_left_out": 1.5, "two_typos": -1.0}
_BIRTHDAY_WEIGHTS = {
    "same": 4.5,
    "day_and_month_swapped": 3.5,
    "same_year": 1.5,
    "unknown": 0.0,
}
_PLACE_WEIGHTS = {"same": 1.0, "unknown": 0.0, "different": -1.5}


def _build_profiles(sightings: DataFrame) -> DataFrame:
    """Return each record's latest non-null name (`words`), birthday, year and place, normalized."""
    iso_date = parse_local(concat("birthday", lit("T00:00:00")))
    attributes = {
        "words": empty_to_null(array_join(plain_words("name"), " ")),
        "birthday": to_date(coalesce(iso_date, parse_day_first_date("birthday"))),
        "year": regexp_extract("birthday", r"\A\s*(\d{4})\s*\z", 1).try_cast("int"),
        "place": empty_to_null(array_join(plain_words("place"), " ")),
    }
    latest_non_null = (
        F.max(when(isnotnull(name), struct("fetched_at", name)))[name].alias(name)
        for name in attributes
    )
    profiles = (
        with_columns_evaluated_once(sightings, **attributes)
        .groupBy("record")
        .agg(*latest_non_null)
    )
    year = coalesce(F.year("birthday"), "year")
    return profiles.where("words IS NOT NULL").withColumn("year", year)


def _build_person_records(sightings: DataFrame) -> DataFrame:
    """Return each `record` that has a name, with its `component` and `profile`."""
    people = _build_profiles(sightings).join(
        assign_record_components(sightings), "record"
    )
    profile = struct("words", "birthday", "year", "place").alias("profile")
    return write_scratch(people.select("record", "component", profile))[0]


def _fuzzy_blocking_keys(words: Column) -> Column:
    """Hash a name's deletion variants so that names within two edits share at least one key."""

    def generate_deletion_variants(text: Column) -> Column:
        positions = sequence(lit(1), length(text) + 1)
        return transform(
            positions, lambda position: overlay(text, lit(""), position, 1)
        )

    prefix = F.left(array_join(words, " "), lit(_MAX_KEY_CHARS))
    variants = flatten(
        transform(generate_deletion_variants(prefix), generate_deletion_variants)
    )
    return array_distinct(transform(variants, lambda variant: xxhash64(variant)))


def _find_similar_names(records: DataFrame, others: DataFrame) -> DataFrame:
    """Pair the names in `records` (`words`) with similar names in `others` (`other_words`).

    The `name` column holds the agreement level.
    """
    num_partitions = get_shuffle_partitions(records.sparkSession)
    words = split("words", " ")
    names, other_names = (
        people.select("profile.words").repartition(num_partitions, "words").distinct()
        for people in (records, others)
    )

    def join_on_keys(left_keys: Column, right_keys: Column) -> DataFrame:
        left = names.select("words", explode(left_keys).alias("key"))
        right = other_names.select("words", explode(right_keys)).toDF(
            "other_words", "key"
        )
        # Force a sort-merge join: Spark's size estimate misses that keys far outnumber names.
        return left.join(right.hint("merge"), "key").drop("key")

    def build_subset_keys(subset_size: int) -> Column:
        pair_hashes = transform(
            words, lambda a: transform(words, lambda b: xxhash64(a, b))
        )
        keys = transform(
            flatten(pair_hashes),
            lambda pair_hash: xxhash64(pair_hash, lit(subset_size)),
        )
        return when(array_size(words) > subset_size, keys).otherwise(array())

    typo_keys = array_union(
        _fuzzy_blocking_keys(words), _fuzzy_blocking_keys(sort_array(words))
    )
    # A name that contains a shorter one includes its first and last words. Adding the word count
    # to the key avoids pairing the many three-word names that differ only in the middle word.
    first_last_hash = xxhash64(element_at(words, 1), element_at(words, -1))
    first_last_keys = array(xxhash64(first_last_hash, least(array_size(words), lit(3))))
    subset_keys = array_union(build_subset_keys(2), build_subset_keys(3))
    pairs = (
        join_on_keys(typo_keys, typo_keys)
        .union(join_on_keys(first_last_keys, subset_keys))
        .union(join_on_keys(subset_keys, first_last_keys))
    )
    # Identical names share all of their keys, so pair them directly instead.
    exact_matches = names.intersect(other_names).select("words", "words")
    pairs = pairs.where("words != other_words").distinct().union(exact_matches)
    compared = with_columns_evaluated_once(
        pairs, name=_name_agreement(words, split("other_words", " "))
    )
    return write_scratch(compared.where("name IS NOT NULL"))[0]


def _blocking_attributes() -> list[Column]:
    """Return a `profile`'s birthday (ignoring day/month order), year and place as strings."""
    birthday, year, place = (
        col("profile")[attribute] for attribute in ("birthday", "year", "place")
    )
    day_and_month = sort_array(array(day(birthday), month(birthday)))
    attributes = (
        when(birthday.isNotNull(), array_append(day_and_month, year)),
        year,
        place,
    )
    return [attribute.cast("string") for attribute in attributes]


def _explode_blocking_keys(people: DataFrame, end: str, words: str) -> DataFrame:
    """Emit each row as a struct named by `end`, once per `block`: birthday, year and place."""
    blocks = (
        concat(lit(f"{i}:"), attribute)
        for i, attribute in enumerate(_blocking_attributes())
    )
    exploded_blocks = posexplode(array_compact(array(*blocks))).alias(
        f"{end}_level", "block"
    )
    return people.select(
        struct("*").alias(end), col("profile.words").alias(words), exploded_blocks
    )


def _find_candidate_pairs(
    records: DataFrame, others: DataFrame, names: DataFrame
) -> DataFrame:
    """Return each candidate pair once, with `a` from `records` and `b` from `others`.

    Pairs join on the most specific block of the less complete record, so that records with
    conflicting birthdays are not paired.
    """
    a = _explode_blocking_keys(records, "a", "words")
    b = _explode_blocking_keys(others, "b", "other_words")
    pairs_from_a = (
        a.where("a_level = 0").join(names, "words").join(b, ["other_words", "block"])
    )
    pairs_from_b = b.where("b_level = 0").join(names, "other_words")
    pairs_from_b = pairs_from_b.join(a.where("a_level > 0"), ["words", "block"])
    return pairs_from_a.unionByName(pairs_from_b).select("a", "b", "name")


def _name_agreement(a: Column, b: Column) -> Column:
    def edit_distance(reorder: Callable[[Column], Column]) -> Column:
        return levenshtein(*(array_join(reorder(words), " ") for words in (a, b)))

    def sort_letters(words: Column) -> Column:
        return sort_array(split(array_join(words, ""), ""))

    distance = least(edit_distance(sort_array), edit_distance(lambda words: words))
    is_transposition = (distance == 2) & (sort_letters(a) == sort_letters(b))
    min_word_count = least(array_size(a), array_size(b))
    is_subset = (min_word_count > 1) & (
        array_size(array_intersect(a, b)) == min_word_count
    )
    return (
        when(distance == 0, "same")
        .when((distance == 1) | is_transposition, "typo")
        .when(is_subset, "middle_left_out")
        .when(distance == 2, "two_typos")
    )


def _birthday_agreement(a: Column, b: Column) -> Column:
    is_swapped = make_date(a.year, day(a.birthday), month(a.birthday)) == b.birthday
    return (
        when(a.year.isNull() | b.year.isNull(), "unknown")
        .when(a.year != b.year, None)
        .when(a.birthday.isNull() | b.birthday.isNull(), "same_year")
        .when(a.birthday == b.birthday, "same")
        .when(when(day(a.birthday) <= 12, is_swapped), "day_and_month_swapped")
    )


def _agreement_weight(name: str, weights: dict[str, float]) -> Column:
    return coalesce(
        *(when(col(name) == level, weight) for level, weight in weights.items())
    )


def _scored(pairs: DataFrame) -> DataFrame:
    """Score pairs (`a`, `b`) with a similar `name`, dropping those with conflicting birthdays."""
    a, b = col("a.profile"), col("b.profile")
    place_agreement = when(a.place == b.place, "same").when(
        a.place != b.place, "different"
    )
    compared = with_columns_evaluated_once(
        pairs,
        birthday=_birthday_agreement(a, b),
        place=place_agreement.otherwise("unknown"),
    )
    weights = {
        "name": _NAME_WEIGHTS,
        "birthday": _BIRTHDAY_WEIGHTS,
        "place": _PLACE_WEIGHTS,
    }
    log_odds = _PRIOR + sum(_agreement_weight(*entry) for entry in weights.items())
    return compared.where("birthday IS NOT NULL").select(
        "*",
        col("a.record").alias("record"),
        col("b.record").alias("matched"),
        (1 / (1 + exp(-log_odds))).alias("score"),
    )


def _explode_match_groups(people: DataFrame, linked: bool) -> DataFrame:
    """Emit each row once per `group`: birthday, year or wildcard, crossed with place or wildcard.

    `vague` marks rows whose birth data is more specific than the group's. If `linked` is true,
    groups are scoped to a component, and only then may both birth and place be wildcards.
    """
    *birth_keys, place = _blocking_attributes()
    birth_keys, place_keys = (
        array_compact(array(*keys, lit(_WILDCARD))) for keys in (birth_keys, [place])
    )
    exploded = people.select("*", posexplode(birth_keys).alias("level", "birth"))
    exploded = exploded.withColumn("place", explode(place_keys))
    if not linked:
        exploded = exploded.where(
            (col("birth") != _WILDCARD) | (col("place") != _WILDCARD)
        )
    return exploded.select(
        struct("record", "profile").alias("person"),
        "profile.words",
        concat_ws("|", "birth", "place", *(["component"] if linked else [])).alias(
            "group"
        ),
        (col("level") > 0).alias("vague"),
    )


def _find_best_group_matches(
    visitors: DataFrame, customers: DataFrame, names: DataFrame, linked: bool
) -> DataFrame:
    """Return the best `matched` customer per visitor `record`, within its component if `linked`.

    A visitor's candidates are all customers in its most specific groups and, in a `vague` group,
    those with no more specific birth data. Per name, at most four customers in a group can rank
    first: the minimum record key with and without a place, for each day/month order. A customer
    with that name from the visitor's own place is covered by another group.
    """
    join_keys = ["group", "vague"]
    b = col("b.profile")
    visitor_groups = _explode_match_groups(visitors, linked).withColumnRenamed(
        "person", "a"
    )
    customer_groups = _explode_match_groups(customers, linked).toDF(
        "b", "other_words", "group", "knows_more"
    )
    matches_vague_group = ~col("knows_more") & b.birthday.isNull()
    candidates = customer_groups.select(
        "b",
        "other_words",
        "group",
        explode(array_distinct(array(lit(False), matches_vague_group))).alias("vague"),
        when(~col("knows_more"), b.birthday).alias("born"),
        b.place.isNull().alias("placeless"),
    )
    dedupe_keys = [*join_keys, "born", "placeless"]
    representatives = first_per_key(
        candidates, ["other_words", *dedupe_keys], ["b.record"]
    )
    lookups = semi_join(
        visitor_groups.select("words", *join_keys).distinct(),
        candidates.select(*join_keys),
    )
    name_matches = lookups.join(names, "words").join(
        representatives, ["other_words", *join_keys]
    )
    order_by = [_agreement_weight("name", _NAME_WEIGHTS).desc(), "b.record"]
    pairs = visitor_groups.join(
        first_per_key(name_matches, ["words", *dedupe_keys], order_by),
        ["words", *join_keys],
    )
    scored = _scored(pairs).select(
        "record", "matched", "score", lit(linked).alias("linked")
    )
    return first_per_key(scored, ["record"], [desc("score"), "matched"])


def _find_best_matches(visitors: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the best `matched` customer per visitor `record`, preferring `linked` customers."""
    names = _find_similar_names(visitors, customers)
    linked_customers = semi_join(customers, visitors.select("component"))
    linked_matches, _ = write_scratch(
        _find_best_group_matches(visitors, linked_customers, names, linked=True)
    )
    unmatched_visitors = anti_join(visitors, linked_matches.select("record"))
    return linked_matches.union(
        _find_best_group_matches(unmatched_visitors, customers, names, linked=False)
    )


def _with_source_columns(pairs: DataFrame) -> DataFrame:
    key_cols = *split_record_key("record"), *split_record_key("matched", "matched_")
    return pairs.select(*key_cols, "name", "birthday", "place", "score")


def suggest_matches(sightings: DataFrame) -> DataFrame:
    """Return every candidate pair not linked by phone or email, with a `score` from 0 to 1.

    `name`, `birthday` and `place` hold the agreement levels. Name comparison ignores accents, case,
    emoji and word order. No score threshold is applied: above 0.5 a pair is more likely than not
    the same person, and above 0.9 it is nearly certain.

    Records with the same name and the same place or birth year produce all pairwise combinations.
    """
    people = _build_person_records(sightings)
    pairs = _find_candidate_pairs(people, people, _find_similar_names(people, people))
    return _with_source_columns(
        _scored(pairs.where("a.record > b.record AND a.component != b.component"))
    )


def customer_fuzzy_match(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find customers with similar names, birthdays and places but no shared phone or email."""
    return suggest_matches(extract_person_observations(Feeds(spark, feed_dir)))


def walkin_customer_match(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return every walk-in form with its best-matching existing customer, if any.

    `phone_agrees` indicates whether the two are also linked by phone. A linked customer takes
    priority and does not need to share a birth year or place with the form.
    """
    feeds = Feeds(spark, feed_dir)
    forms = feeds.read(WALKIN_FORMS).selectExpr(
        f"concat('{WALKIN}:', form_id) AS record",
        "fetched_at",
        "array(phone) AS phones",
        "full_name AS name",
        "birthday",
        "place",
    )
    sightings = extract_person_observations(feeds).unionByName(
        forms, allowMissingColumns=True
    )
    people = _build_person_records(sightings)
    is_form = col("record").startswith(f"{WALKIN}:")
    best_matches = _find_best_matches(people.where(is_form), people.where(~is_form))
    return (
        forms.select("record")
        .distinct()
        .join(best_matches, "record", "left")
        .select(
            split_record_key("record")[1].alias("form_id"),
            *split_record_key("matched", "matched_"),
            "score",
            col("linked").alias("phone_agrees"),
        )
    )
