"""The film job: wiki records and a catalogue export reconciled into one films table with rating counts.

Stages, each a DataFrame function:

1. :func:`wiki_records` parses raw records into ``attrs`` / ``kinds`` maps.
2. :func:`clean_wiki_films` filters them, merges synonym keys, deduplicates by
   title id and parses money, dates and durations: one typed row per film.
3. :func:`clean_catalogue` removes adult and corrupt catalogue rows and types the rest.
4. :func:`joined_pairs` / :func:`reconcile_films` join the two by title id into
   the 31-column films table; the catalogue wins on shared fields and the wiki
   fills runtime, budget and revenue where the catalogue holds 0.
5. :func:`movies_with_rating_counts` adds the per-value rating counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.casts import flag_true, lenient_cast, strict_cast, strict_date
from kiln.functions.dates import parse_date_text
from kiln.functions.durations import parse_duration_minutes
from kiln.functions.money import parse_money
from kiln.functions.text import TITLE_ID, as_string_array, extract_title_id, join_list_text
from kiln.operators.clean import dedup_keep_first, drop_rows_where, fill_from_fallback
from kiln.operators.reconcile import attach_counts, count_values, join_suffixed, value_label
from kiln.operators.records import filter_key_presence, fold_keys, kind_of, merge_alias_keys, value_of
from kiln.sources.records import parse_records

# A record describes a film when it names a director, carries a title link and
# is not a series.
DIRECTOR_KEYS = ["Director", "Directed by"]
REQUIRED_KEYS = ["imdb_link"]
SERIES_KEYS = ["No. of episodes"]

# Alternate-title keys folded into one map; McCune-Reischauer occurs with a
# hyphen and with an en dash, and both spellings are kept as written.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn",
    "Japanese", "Literally", "Mandarin", "McCune-Reischauer", "McCune–Reischauer", "Original title",
    "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional", "Yiddish",
]

# Synonym keys per standard field, strongest first; the last key of each list is
# the field's own name in the records.
ALIAS_RULES = {
    "writers": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "release_date_text": ["Released", "Release Date", "Original release", "Release date"],
    "producers": ["Producer", "Produced by", "Producer(s)"],
    "composers": ["Theme music composer", "Music by", "Composer(s)"],
    "production_company": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "country": ["Country of origin", "Country"],
    "director": ["Directed by", "Director"],
    "distributor": ["Distributed by", "Distributor"],
    "editors": ["Edited by", "Editor(s)"],
    "running_time_text": ["Length", "Running time"],
}

# The ten rating values, in half steps.
RATING_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
RATING_COLUMNS = ["rating_" + value_label(v) for v in RATING_VALUES]

# Release-date rule for wrong matches: a wiki date after the first and a
# catalogue date before the second mark two different films.
WIKI_DATE_AFTER = "1996-01-01"
CATALOGUE_DATE_BEFORE = "1965-01-01"

WIKI_COLUMNS = [
    "seq", "imdb_id", "url", "title", "imdb_link", "box_office", "budget", "release_date",
    "running_time", "language", "country", "distributor", "producers", "director", "starring",
    "cinematography", "editors", "writers", "composers", "based_on",
]

CATALOGUE_COLUMNS = [
    "id", "imdb_id", "title", "original_title", "tagline", "belongs_to_collection", "budget",
    "revenue", "runtime", "release_date", "popularity", "vote_average", "vote_count", "video",
    "genres", "original_language", "overview", "spoken_languages", "production_companies",
    "production_countries", "homepage", "poster_path", "status",
]

FILM_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
]


def wiki_records(raw: DataFrame) -> DataFrame:
    """Raw ``seq, fetched_at, doc`` rows parsed into ``attrs`` and ``kinds``; malformed text fails the job."""
    return parse_records(raw, keep=("seq", "fetched_at"))


def present_films(records: DataFrame) -> DataFrame:
    """Records that name a director, carry a title link and are not series (key presence only)."""
    return filter_key_presence(records, any_of=DIRECTOR_KEYS, all_of=REQUIRED_KEYS, none_of=SERIES_KEYS)


def with_title_id(records: DataFrame) -> DataFrame:
    """Add ``imdb_id`` from the ``imdb_link`` value (null unless it is text holding an id)."""
    return records.withColumn("imdb_id", extract_title_id(value_of("imdb_link"), kind_of("imdb_link")))


def with_alt_titles(records: DataFrame) -> DataFrame:
    """Add the ``alt_titles`` map of alternate-title keys, null when there are none."""
    return fold_keys(records, ALT_TITLE_KEYS, "alt_titles")


def with_aliases(records: DataFrame) -> DataFrame:
    """Add the ten merged fields (text and kind) from their synonym keys."""
    return merge_alias_keys(records, ALIAS_RULES)


def box_office_text(attrs: str = "attrs", kinds: str = "kinds") -> Column:
    return join_list_text(F.col(attrs)["Box office"], F.col(kinds)["Box office"])


def budget_text(attrs: str = "attrs", kinds: str = "kinds") -> Column:
    return join_list_text(F.col(attrs)["Budget"], F.col(kinds)["Budget"])


def release_date_text() -> Column:
    """Merged release-date text; needs :func:`with_aliases`."""
    return join_list_text(F.col("release_date_text"), F.col("release_date_text_kind"), others=True)


def running_time_text() -> Column:
    """Merged running-time text; needs :func:`with_aliases`."""
    return join_list_text(F.col("running_time_text"), F.col("running_time_text_kind"), others=True)


def _list(field: str) -> Column:
    return as_string_array(F.col(field), F.col(f"{field}_kind"))


def _raw_list(key: str) -> Column:
    return as_string_array(value_of(key), kind_of(key))


def clean_wiki_films(records: DataFrame) -> DataFrame:
    """Parsed records to one typed row per film (columns :data:`WIKI_COLUMNS`).

    Records pass the presence rule, get their title id and are deduplicated by
    it before any text parsing, keeping the lowest ``seq``; null ids form one
    group. The dedup is a grouped ``min_by``, so a hot id is pre-aggregated on
    the map side.
    """
    films = with_title_id(present_films(records)).select("seq", "imdb_id", "attrs", "kinds")
    first = dedup_keep_first(films, "imdb_id", "seq")
    merged = with_aliases(first)
    return merged.select(
        "seq",
        "imdb_id",
        value_of("url").alias("url"),
        value_of("title").alias("title"),
        value_of("imdb_link").alias("imdb_link"),
        parse_money(box_office_text()).alias("box_office"),
        parse_money(budget_text(), footnotes=True).alias("budget"),
        parse_date_text(release_date_text()).alias("release_date"),
        parse_duration_minutes(running_time_text()).alias("running_time"),
        _raw_list("Language").alias("language"),
        _list("country").alias("country"),
        _list("distributor").alias("distributor"),
        _list("producers").alias("producers"),
        _list("director").alias("director"),
        _raw_list("Starring").alias("starring"),
        _raw_list("Cinematography").alias("cinematography"),
        _list("editors").alias("editors"),
        _list("writers").alias("writers"),
        _list("composers").alias("composers"),
        _raw_list("Based on").alias("based_on"),
    )


def clean_catalogue(catalogue: DataFrame) -> DataFrame:
    """Keep rows whose ``adult`` text is exactly ``False``, drop it, and type the columns.

    ``id``, ``budget``, ``popularity`` and ``release_date`` are strict: a kept
    row with bad text fails the job (removed rows never do). The other numeric
    columns are lenient and give null for bad text.
    """
    adult_ok = F.col("adult") == F.lit("False")
    kept = catalogue.filter(adult_ok)

    def guarded(c: str) -> Column:
        return F.when(adult_ok, F.col(c))

    strict = {
        "id": strict_cast(guarded("id"), "bigint", "id"),
        "budget": strict_cast(guarded("budget"), "bigint", "budget"),
        "release_date": strict_date(guarded("release_date"), "yyyy-MM-dd", "release_date"),
        "popularity": strict_cast(guarded("popularity"), "double", "popularity"),
    }
    other = {
        "revenue": lenient_cast(F.col("revenue"), "double"),
        "runtime": lenient_cast(F.col("runtime"), "double"),
        "vote_average": lenient_cast(F.col("vote_average"), "double"),
        "vote_count": lenient_cast(F.col("vote_count"), "bigint"),
        "video": flag_true(F.col("video")),
    }
    # A one-row generator: no later filter can slip below the strict casts and spare a bad row from them. The other columns
    # depend on its ``checked`` for that reason, but stay outside, so a caller's scan reads only those it uses.
    rest = [c for c in CATALOGUE_COLUMNS if c not in strict]
    casts = [value.alias(f"{name}_typed") for name, value in strict.items()]
    typed = kept.select(*rest, F.inline(F.array(F.struct(*casts, adult_ok.alias("checked")))))
    named = {c: F.when(F.col("checked"), other.get(c, F.col(c))) for c in rest} | {name: F.col(f"{name}_typed") for name in strict}
    return typed.select(*[named[c].alias(c) for c in CATALOGUE_COLUMNS])


def joined_pairs(wiki: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every matching (wiki film, catalogue row) pair on equal non-null title id.

    Colliding names get ``_wiki`` / ``_kaggle``: ``title``, ``budget`` and
    ``release_date``. Repeated catalogue ids multiply rows. A wiki id is always
    a whole title id, so catalogue rows whose id is not one (null, ``0``, other
    placeholders) can match nothing and are dropped before the join's shuffle,
    where they would otherwise pile up as one hot key.
    """
    matchable = catalogue.filter(F.col("imdb_id").rlike("^" + TITLE_ID + "$"))
    return join_suffixed(wiki, matchable, "imdb_id", ("_wiki", "_kaggle"))


def wrong_match() -> Column:
    """Pairs whose release dates disagree by era; null when either date is missing."""
    return (F.col("release_date_wiki") > F.lit(WIKI_DATE_AFTER).cast("date")) & (
        F.col("release_date_kaggle") < F.lit(CATALOGUE_DATE_BEFORE).cast("date")
    )


def kept_pairs(pairs: DataFrame) -> DataFrame:
    """Joined pairs without the wrong matches; a null date keeps the pair."""
    return drop_rows_where(pairs, wrong_match())


def films_table(pairs: DataFrame) -> DataFrame:
    """The 31 film columns from kept pairs: catalogue fields first, wiki filling zero amounts."""
    return pairs.select(
        "imdb_id",
        F.col("id").alias("kaggle_id"),
        F.col("title_kaggle").alias("title"),
        "original_title", "tagline", "belongs_to_collection",
        F.col("url").alias("wikipedia_url"),
        "imdb_link",
        fill_from_fallback(F.col("runtime"), F.col("running_time")).alias("runtime"),
        fill_from_fallback(F.col("budget_kaggle").cast("double"), F.col("budget_wiki")).alias("budget"),
        fill_from_fallback(F.col("revenue"), F.col("box_office")).alias("revenue"),
        F.col("release_date_kaggle").alias("release_date"),
        "popularity", "vote_average", "vote_count", "genres", "original_language", "overview",
        "spoken_languages", "country", "production_companies", "production_countries", "distributor",
        "producers", "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
    )


def reconcile_films(wiki: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Cleaned wiki films and cleaned catalogue rows to the films table."""
    return films_table(kept_pairs(joined_pairs(wiki, catalogue)))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Per film id, how many ratings of each of the ten values it got (one partial aggregate)."""
    return count_values(ratings, "movieId", "rating", RATING_VALUES)


def movies_with_rating_counts(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every film row followed by its ten rating counts, 0 when none.

    Ratings are aggregated per film before the join, so the join sees one row
    per rated film instead of every rating.
    """
    return attach_counts(films, rating_counts(ratings), "kaggle_id", "movieId", RATING_COLUMNS)
