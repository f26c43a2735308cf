"""Column expressions that parse the query log's clause syntax.

A line's ``conds`` holds clauses ``name=value`` separated by ``;``.  Parsing is
pure JVM-side expression work (split, transform, filter, array_sort) over the
whole log, with no Python in the tasks.

Rules:

- split on ``;``; trim blanks and tabs from each token; drop empty tokens and
  tokens without ``=``;
- split the rest at the first ``=`` into name and value, both trimmed;
- a name must match one of the queryable columns in any letter case, else the
  line is bad with reason ``unknown_column``;
- a value must be a decimal number (``7``, ``07``, ``7.0``, ``-1.5``), else the
  line is bad with reason ``bad_value``;
- the first bad token in text order gives the line's reason and token.

Valid lines become a canonical clause array: distinct ``(name, value)``
structs, names in lower case, values as doubles, sorted by name then value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowvalue.sources.tables import ID

# Blanks and tabs at either end of a token, a name or a value.
EDGE_BLANKS = r"^[ \t]+|[ \t]+$"
# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_BLANKS, "")


def tokens(conds: Column) -> Column:
    """Kept tokens of a line, in text order: array<struct<text, name, value>>, all trimmed."""
    trimmed = F.transform(F.split(F.coalesce(conds, F.lit("")), ";"), _trim)
    kept = F.filter(trimmed, lambda t: t.contains("="))
    return F.transform(
        kept,
        lambda t: F.struct(
            t.alias("text"),
            _trim(F.split(t, "=", 2).getItem(0)).alias("name"),
            _trim(F.split(t, "=", 2).getItem(1)).alias("value"),
        ),
    )


def _name_ok(name: Column, columns: Sequence[str]) -> Column:
    return F.lower(name).isin(*[c.lower() for c in columns])


def _value_ok(value: Column) -> Column:
    return value.rlike(DECIMAL)


def bad_tokens(toks: Column, columns: Sequence[str]) -> Column:
    """The kept tokens whose name is not queryable or whose value is not a decimal number."""
    return F.filter(toks, lambda t: ~(_name_ok(t["name"], columns) & _value_ok(t["value"])))


def first_bad(bad: Column, columns: Sequence[str]) -> Column:
    """struct<reason, token> of the first of the bad tokens, or null when there are none."""
    first = F.element_at(bad, 1)
    return F.when(
        F.size(bad) > 0,
        F.struct(
            F.when(~_name_ok(first["name"], columns), F.lit("unknown_column"))
            .otherwise(F.lit("bad_value"))
            .alias("reason"),
            first["text"].alias("token"),
        ),
    )


def clause_array(toks: Column) -> Column:
    """Canonical clauses of a valid line: distinct (lower name, double value, exact), sorted.

    Adding 0.0 folds -0 into 0 so that equal numbers always compare equal.  Row ids can be larger than a double
    holds exactly, so ``exact`` is their integer; it is null for other columns and for fractions.
    """
    def exact(t: Column) -> Column:
        number = t["value"].try_cast("decimal(38,10)")
        return F.when((F.lower(t["name"]) == ID) & (number == F.floor(number)), number.try_cast("long"))

    pairs = F.transform(
        toks,
        lambda t: F.struct(
            F.lower(t["name"]).alias("name"),
            (t["value"].try_cast("double") + F.lit(0.0)).alias("value"),
            exact(t).alias("exact"),
        ),
    )
    return F.array_sort(F.array_distinct(pairs))


def format_number(v: Column) -> Column:
    """A clause value as a plain decimal without trailing zeros: 7.0 gives '7', 0.0005 gives '0.0005'."""
    integral = (v == F.floor(v)) & (F.abs(v) < F.lit(9.0e18))
    plain = F.regexp_replace(v.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    exact = plain.try_cast("double") == v
    return F.when(integral, v.cast("long").cast("string")).when(exact, plain).otherwise(v.cast("string"))


def canonical_text(clauses: Column) -> Column:
    """Canonical spelling of a clause array: 'name=value' joined by ';' ('' for none)."""
    return F.array_join(
        F.transform(clauses, lambda c: F.concat(c["name"], F.lit("="), F.coalesce(c["exact"].cast("string"), format_number(c["value"])))), ";"
    )


def signature(clauses: Column) -> Column:
    """The constrained column names of a canonical clause array, joined by ','."""
    return F.array_join(F.array_distinct(F.transform(clauses, lambda c: c["name"])), ",")


def is_contradictory(clauses: Column) -> Column:
    """True when a canonical clause array constrains one column to two values."""
    return F.size(F.array_distinct(F.transform(clauses, lambda c: c["name"]))) < F.size(clauses)


def is_blank(conds: Column) -> Column:
    """Null conds, or conds made only of blanks and tabs (the empty string included)."""
    return conds.isNull() | conds.rlike(r"^[ \t]*$")
