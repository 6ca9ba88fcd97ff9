"""Reports over the wiki records: parsing, key use, the cleaning rules one by one, and parser coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.dates import DATE_FORMS, matches_any_date_form, parse_date_text
from kiln.functions.durations import DURATION_FORMS, matches_any_duration_form, parse_duration_minutes
from kiln.functions.money import GROUPED_FORM, IGNORE_CASE, SCALED_FORM, has_grouped, has_scaled, parse_money, prepare_money_text
from kiln.operators.clean import dedup_keep_first, first_order_per_key, head_rows, sample_rows, slice_rows, tail_rows
from kiln.operators.profile import pattern_coverage
from kiln.operators.records import column_names_for, key_inventory, non_string_cells, widen_records
from kiln.plans import films as film_plan
from kiln.session import staged
from kiln.sources.sinks import write_table

def wiki_records_parse(records: DataFrame) -> DataFrame:
    """Each record's key-to-value map, in record order."""
    return records.select("seq", "attrs")


def wiki_records_widen(records: DataFrame) -> DataFrame:
    """One column per distinct key, absent keys as null, names made unique ignoring case."""
    return widen_records(records)


def wiki_key_inventory(records: DataFrame) -> DataFrame:
    """Per key: records holding it, non-null ones, and strings, lists and other values."""
    return key_inventory(records)


def wiki_presence_filter(records: DataFrame) -> DataFrame:
    """``seq`` of records that name a director, carry a title link and are not series."""
    return film_plan.present_films(records).select("seq")


def wiki_alt_titles(records: DataFrame) -> DataFrame:
    """Each record's alternate titles as one map, null when it has none."""
    return film_plan.with_alt_titles(records).select("seq", "alt_titles")


def wiki_alias_merge(records: DataFrame) -> DataFrame:
    """Each record's ten standard fields resolved from their synonym keys."""
    return film_plan.with_aliases(records).select("seq", *film_plan.ALIAS_RULES)


def wiki_imdb_ids(records: DataFrame) -> DataFrame:
    """Each record's title id from its link."""
    return film_plan.with_title_id(records).select("seq", "imdb_id")


def wiki_dedup_first(records: DataFrame) -> DataFrame:
    """The first film record per title id, null ids as one group."""
    candidates = film_plan.with_title_id(film_plan.present_films(records))
    return first_order_per_key(candidates, "imdb_id", "seq").select("imdb_id", "seq")


def wiki_head_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw records in file order."""
    return head_rows(raw.select("seq", "doc"), n)


def wiki_sample_rows(raw: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """A reproducible sample of exactly ``n`` raw records."""
    return sample_rows(raw.select("seq", "doc"), n, seed)


def wiki_slice_rows(raw: DataFrame, start: int = 10, stop: int = 20, tail: int | None = None) -> DataFrame:
    """Raw records by position in file order, or with ``tail`` the last ones."""
    rows = raw.select("seq", "doc")
    return tail_rows(rows, tail) if tail is not None else slice_rows(rows, start, stop)


def wiki_non_string_cells(records: DataFrame) -> DataFrame:
    """Per record and key, the values that are lists, objects, numbers or booleans."""
    return non_string_cells(records)


def wiki_box_office_values(records: DataFrame) -> DataFrame:
    """Each record's box office as a dollar amount."""
    return records.select("seq", parse_money(film_plan.box_office_text()).alias("box_office"))


def wiki_budget_values(records: DataFrame) -> DataFrame:
    """Each record's budget as a dollar amount, footnote marks ignored."""
    return records.select("seq", parse_money(film_plan.budget_text(), footnotes=True).alias("budget"))


def wiki_release_dates(records: DataFrame) -> DataFrame:
    """Each record's merged release-date text as a calendar date."""
    return film_plan.with_aliases(records).select("seq", parse_date_text(film_plan.release_date_text()).alias("release_date"))


def wiki_running_times(records: DataFrame) -> DataFrame:
    """Each record's merged running-time text in minutes."""
    return film_plan.with_aliases(records).select("seq", parse_duration_minutes(film_plan.running_time_text()).alias("running_time"))


def money_form_flags(records: DataFrame) -> DataFrame:
    """For each prepared budget text, whether it holds the scaled and the grouped form."""
    text = prepare_money_text(film_plan.budget_text(), footnotes=True)
    return records.select("seq", text.alias("text")).filter(F.col("text").isNotNull()).select(
        "seq", has_scaled(F.col("text")).alias("scaled"), has_grouped(F.col("text")).alias("grouped")
    )


def _prepared_texts() -> dict[str, Column]:
    return {
        "box_office": prepare_money_text(film_plan.box_office_text()),
        "budget": prepare_money_text(film_plan.budget_text(), footnotes=True),
        "release_date": film_plan.release_date_text(),
        "running_time": film_plan.running_time_text(),
    }


def wiki_unparsed_values(records: DataFrame) -> DataFrame:
    """Per record and field, prepared texts that no form of the field's parser matches."""
    texts = _prepared_texts()
    matched = {
        "box_office": lambda t: has_scaled(t) | has_grouped(t),
        "budget": lambda t: has_scaled(t) | has_grouped(t),
        "release_date": matches_any_date_form,
        "running_time": matches_any_duration_form,
    }
    cells = F.array(*[
        F.struct(F.lit(f).alias("field"), t.alias("text"), matched[f](t).alias("ok")) for f, t in texts.items()
    ])
    return (
        film_plan.with_aliases(records)
        .select("seq", F.explode(cells).alias("c"))
        .filter(F.col("c.text").isNotNull() & ~F.col("c.ok"))
        .select("seq", "c.field", "c.text")
    )


def text_pattern_coverage(records: DataFrame) -> DataFrame:
    """Per field and form: texts present and texts the form matches anywhere, over all records."""
    texts = _prepared_texts()

    def money(t):
        return [("scaled", t.rlike(IGNORE_CASE + SCALED_FORM)), ("grouped", t.rlike(IGNORE_CASE + GROUPED_FORM))]

    forms = {
        "box_office": money(texts["box_office"]),
        "budget": money(texts["budget"]),
        "release_date": [(name, texts["release_date"].rlike(p)) for name, p in DATE_FORMS],
        "running_time": [(name, texts["running_time"].rlike(p)) for name, p in DURATION_FORMS],
    }
    return pattern_coverage(film_plan.with_aliases(records), texts, forms)


def _sparse_fields(records: DataFrame) -> Column:
    """Per record, (field, filled) entries after alias merging and alternate-title folding."""
    removed = {k for keys in film_plan.ALIAS_RULES.values() for k in keys} | set(film_plan.ALT_TITLE_KEYS)
    removed_arr = F.array(*[F.lit(k) for k in sorted(removed)])
    plain = F.transform(
        F.filter(F.map_entries("attrs"), lambda e: ~F.array_contains(removed_arr, e["key"])),
        lambda e: F.struct(e["key"].alias("field"), e["value"].isNotNull().alias("filled")),
    )
    merged = [
        F.when(
            F.col(f"{field}_kind").isNotNull(),
            F.struct(F.lit(field).alias("field"), F.col(field).isNotNull().alias("filled")),
        )
        for field in film_plan.ALIAS_RULES
    ]
    alt = F.when(F.col("alt_titles").isNotNull(), F.struct(F.lit("alt_titles").alias("field"), F.lit(True).alias("filled")))
    imdb = F.struct(F.lit("imdb_id").alias("field"), F.col("imdb_id").isNotNull().alias("filled"))
    return F.concat(plain, F.filter(F.array(*merged, alt, imdb), lambda e: e.isNotNull()))


def _first_films(records: DataFrame) -> DataFrame:
    """The first film record of each title id with its merged fields and alternate titles."""
    candidates = film_plan.with_title_id(film_plan.present_films(records)).select("seq", "imdb_id", "attrs", "kinds")
    first = dedup_keep_first(candidates, "imdb_id", "seq")
    return film_plan.with_alt_titles(film_plan.with_aliases(first))


def wiki_sparse_columns(records: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per field of the deduplicated film records: missing count and whether it is kept.

    A field is kept when it is absent or null in fewer than ``threshold`` times
    the number of records. Every record has exactly one ``imdb_id`` entry, so the
    record count comes out of the same aggregation.
    """
    return _field_use(_first_films(records), threshold)


def _field_use(merged: DataFrame, threshold: float) -> DataFrame:
    entries = merged.select(F.explode(_sparse_fields(merged)).alias("e"))
    per_field = entries.groupBy(F.col("e.field").alias("field")).agg(
        F.count(F.lit(1)).alias("present"), F.count_if("e.filled").alias("filled")
    )
    # One row per distinct field name, so this window holds a schema-sized table.
    n = F.max(F.when(F.col("field") == "imdb_id", F.col("present"))).over(Window.partitionBy())
    missing = (n - F.col("filled")).cast("bigint")
    return per_field.select("field", missing.alias("missing"), (missing < F.lit(threshold) * n).alias("kept"))


def write_pruned_films(records: DataFrame, target: str, threshold: float = 0.9) -> dict[str, str]:
    """Write the first film record of each title id as a table with one column per field that is filled often enough.

    A field is left out if at least ``threshold`` of the records lack it or have null. The columns are ``seq``, the kept
    fields under snake-case names (their text; other values than text as JSON), and ``alt_titles``, a map, if it is kept.
    Returns each kept field's name in the records with its column; it is read from the data, so it differs between sources.
    """
    merged = staged(_first_films(records), "first-films")
    kept = [r["field"] for r in _field_use(merged, threshold).filter("kept").orderBy("field").collect()]
    columns = column_names_for(["seq", *kept])

    made = {"imdb_id", "alt_titles", *film_plan.ALIAS_RULES}
    values = [(F.col(f) if f in made else F.col("attrs")[F.lit(f)]).alias(columns[f]) for f in kept]
    write_table(merged.select("seq", *values), target)
    return {f: columns[f] for f in kept}


def wiki_films_pruned(spark: SparkSession, target: str, columns: Mapping[str, str]) -> DataFrame:
    """The written table with its fields as one map, named as in the records, and the alternate titles."""
    table = spark.read.parquet(target)
    fields = [f for f in columns if f != "alt_titles"]
    entries = F.map_from_arrays(F.array(*[F.lit(f) for f in fields]), F.array(*[F.col(columns[f]) for f in fields]))
    none = F.lit(None).cast("map<string,string>")
    alt_titles = F.col(columns["alt_titles"]) if "alt_titles" in columns else none
    empty = F.create_map().cast("map<string,string>")
    return table.select("seq", (entries if fields else empty).alias("fields"), alt_titles.alias("alt_titles"))


# --- SQL stating the expected results (DuckDB, over the tables as views of the same names) ---

def _path(key_sql: str) -> str:
    return f"""'$."' || replace({key_sql}, '"', '\\"') || '"'"""


def _has(key: str) -> str:
    return f"list_contains(json_keys(doc), '{key}')"


WIKI_PRESENCE_FILTER_SQL = f"""
SELECT seq FROM wiki_records
WHERE ({_has('Director')} OR {_has('Directed by')}) AND {_has('imdb_link')} AND NOT {_has('No. of episodes')}
"""

WIKI_IMDB_IDS_SQL = """
SELECT seq, CASE WHEN json_type(doc, '$."imdb_link"') = 'VARCHAR'
                 THEN nullif(regexp_extract(json_extract_string(doc, '$."imdb_link"'), 'tt[0-9]{7,}'), '') END AS imdb_id
FROM wiki_records
"""

WIKI_DEDUP_FIRST_SQL = f"""
WITH ids AS ({WIKI_IMDB_IDS_SQL}), films AS ({WIKI_PRESENCE_FILTER_SQL})
SELECT imdb_id, min(seq) AS seq FROM ids JOIN films USING (seq) GROUP BY imdb_id
"""

WIKI_HEAD_ROWS_SQL = "SELECT seq, doc FROM wiki_records ORDER BY seq LIMIT 5"

WIKI_SLICE_ROWS_SQL = "SELECT seq, doc FROM wiki_records ORDER BY seq LIMIT 10 OFFSET 10"

_ENTRIES = f"""
SELECT seq, k AS key, json_type(doc, {_path('k')}) AS t, json_extract(doc, {_path('k')})::VARCHAR AS v
FROM wiki_records, unnest(json_keys(doc)) AS u(k)
"""

WIKI_KEY_INVENTORY_SQL = f"""
WITH e AS ({_ENTRIES})
SELECT key, count(*)::BIGINT AS records, count_if(t <> 'NULL')::BIGINT AS non_null,
       count_if(t = 'VARCHAR')::BIGINT AS string_values, count_if(t = 'ARRAY')::BIGINT AS list_values,
       count_if(t NOT IN ('NULL', 'VARCHAR', 'ARRAY'))::BIGINT AS other_values
FROM e GROUP BY key
"""

WIKI_NON_STRING_CELLS_SQL = f"""
WITH e AS ({_ENTRIES})
SELECT seq, key, CASE t WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean'
                        ELSE 'number' END AS value_type, v AS value
FROM e WHERE t NOT IN ('NULL', 'VARCHAR')
"""


def _text_of(key: str) -> str:
    p = f"""'$."{key}"'"""
    return (f"CASE json_type(doc, {p}) WHEN 'VARCHAR' THEN json_extract_string(doc, {p}) WHEN 'NULL' THEN NULL "
            f"ELSE json_extract(doc, {p})::VARCHAR END")


def _merged(keys) -> str:
    return "CASE " + " ".join(f"WHEN {_has(k)} THEN {_text_of(k)}" for k in keys) + " END"


WIKI_ALIAS_MERGE_SQL = (
    "SELECT seq, "
    + ", ".join(f"{_merged(keys)} AS {field}" for field, keys in film_plan.ALIAS_RULES.items())
    + " FROM wiki_records"
)
