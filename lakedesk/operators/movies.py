"""Movie lists of any column order as one table with typed columns.

A file's columns are found by the names in its first record.  Files that lack
one of the declared columns, or name it twice, are rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedesk.functions.formats import CSV_COLUMNS, without_bom
from lakedesk.functions.records import csv_cells, csv_records, py_strip
from lakedesk.functions.text import decode_utf8

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _part(text: Column, pattern: str, group: int = 1) -> Column:
    """A group of a pattern that must match the whole text, else null."""
    return F.when(text.rlike(f"\\A(?:{pattern})\\z"), F.regexp_extract(text, f"\\A(?:{pattern})\\z", group))


def minutes(text: Column) -> Column:
    """'142', '142 min' or '2h 22m' as minutes."""
    long_form = "([0-9]{1,6})h ([0-9]{1,6})m"
    hours, rest = _part(text, long_form, 1).cast("int"), _part(text, long_form, 2).cast("int")
    return F.coalesce(_part(text, "([0-9]+)(?: min)?").try_cast("int"), hours * 60 + rest)


def decimal_number(text: Column) -> Column:
    """A number with a decimal point or comma."""
    return F.replace(_part(text, "([+-]?[0-9]+(?:[.,][0-9]+)?)"), F.lit(","), F.lit(".")).try_cast("double")


def whole_number(text: Column) -> Column:
    """'1234', '-5', '1,234' or '1.2M' as a whole number."""
    millions = _part(text, "(-?[0-9]{1,12}(?:[.][0-9]{1,6})?)M").cast("decimal(18,6)") * 1_000_000
    plain = F.replace(_part(text, "(-?[0-9]+(?:,[0-9]+)*)"), F.lit(","), F.lit(""))
    return F.coalesce(plain.try_cast("bigint"), millions.cast("bigint"))


def calendar_date(text: Column) -> Column:
    """'2019-05-31' (a time may follow), '31/05/2019', '31-05-2019' or 'May 31, 2019'; impossible dates are null."""
    day_first = "([0-9]{2})([/-])([0-9]{2})\\2([0-9]{4})"
    named = f"({'|'.join(MONTHS)}) ([0-9]{{1,2}}), ([0-9]{{4}})"
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), _part(text, named, 1)).cast("string")
    iso = F.coalesce(
        _part(text, "([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]+[0-9]{1,2}:.*)?"),
        F.concat(_part(text, day_first, 4), F.lit("-"), _part(text, day_first, 3), F.lit("-"), _part(text, day_first, 1)),
        F.concat(_part(text, named, 3), F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(_part(text, named, 2), 2, "0")))
    return iso.try_cast("date")


def _with_header(files: DataFrame) -> DataFrame:
    """Each file's records and, per declared column, the places of its name in the header (from 0)."""
    records = files.select("path", csv_records(without_bom(decode_utf8("content"))).alias("records"))
    header = F.transform(F.coalesce(csv_cells(F.get("records", F.lit(0))), F.array().cast("array<string>")), lambda c: F.lower(py_strip(c)))
    named = records.select("path", "records", header.alias("header"))
    places = F.transform(F.array(*[F.lit(c.lower()) for c in CSV_COLUMNS]), lambda name: F.filter(
        F.transform("header", lambda cell, i: F.when(cell == name, i)), lambda i: i.isNotNull()))
    return named.select("path", "records", places.alias("places"))


def rejected_files(files: DataFrame) -> DataFrame:
    """CSV files (path, content) whose header lacks or repeats a declared column: path, reason."""
    names = F.array(*[F.lit(c) for c in CSV_COLUMNS])

    def those(wrong) -> Column:
        return F.array_join(F.filter(F.transform("places", lambda p, i: F.when(wrong(F.size(p)), F.get(names, i))), lambda n: n.isNotNull()), ", ")

    lacking, repeated = those(lambda n: n == 0), those(lambda n: n > 1)
    return _with_header(files).where(F.exists("places", lambda p: F.size(p) != 1)).select(
        "path", F.concat_ws("; ", F.when(lacking != "", F.concat(F.lit("lacks "), lacking)),
                            F.when(repeated != "", F.concat(F.lit("repeats "), repeated))).alias("reason"))


def typed_movies(files: DataFrame) -> DataFrame:
    """One row per movie of the accepted CSV files (path, content); what has no valid value is null."""
    good = _with_header(files).where(F.forall("places", lambda p: F.size(p) == 1))
    rows = good.select("path", F.transform("places", lambda p: F.get(p, F.lit(0))).alias("place"), F.posexplode("records").alias("record_no", "record"))
    cells = rows.where("record_no > 0").select("path", F.col("record_no").cast("bigint").alias("record_no"), "place", csv_cells(F.col("record")).alias("cells")) \
        .where(F.size("cells") > 0)
    texts = cells.select("path", "record_no", *[
        F.nullif(py_strip(F.get("cells", F.get("place", F.lit(i)))), F.lit("")).alias(name) for i, name in enumerate(CSV_COLUMNS)])
    c = {name: F.col(f"`{name}`") for name in CSV_COLUMNS}
    return texts.select(
        "path", "record_no", c["Title"].alias("title"), c["Genre"].alias("genre"),
        calendar_date(c["ReleaseDate"]).alias("release_date"), minutes(c["Runtime"]).alias("runtime_min"),
        decimal_number(c["IMDB Score"]).alias("imdb_score"), c["Language"].alias("language"),
        whole_number(c["Views"]).alias("views"), calendar_date(c["AddedDate"]).alias("added_date"))
