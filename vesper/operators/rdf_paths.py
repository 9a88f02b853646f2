"""Property paths over RDF statements, given as nested data.

A path is the IRI of a predicate, or a tuple of an operator and its parts:

* ``("then", a, b, ...)`` one after the other, ``("or", a, b, ...)`` either, ``("back", a)`` from object to subject;
* ``("many", a)`` one or more times, ``("maybe", a)`` once or not at all;
* ``("not", iri, ...)`` any predicate but these.

Each part is a table of distinct pairs of terms, and the operators are joins, unions and a closure
whose longest path doubles in each round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesper.operators.order import Pieces
from vesper.session import materialize

Path = str | tuple


def terms(triples: DataFrame) -> DataFrame:
    """(p, s, o) once each. An end is its text and, for literals, datatype and language, as only equal terms
    meet; language tags ignore case."""
    literal = F.when(F.col("o_kind") == "literal", F.concat_ws("@", F.coalesce("datatype", F.lit("")), F.lower("lang")))
    subject = F.struct(F.col("s").alias("text"), F.lit(None).cast("string").alias("literal"))
    return triples.select("p", subject.alias("s"), F.struct(F.col("o").alias("text"), literal.alias("literal")).alias("o")).distinct()


def pairs(statements: DataFrame, path: Path) -> DataFrame:
    """Distinct (s, o) that ``path`` leads from and to, over ``statements`` made by ``terms``."""
    if isinstance(path, str):
        return statements.filter(F.col("p") == path).select("s", "o")
    kind, *parts = path
    if kind == "not":
        return statements.filter(~F.col("p").isin(*parts)).select("s", "o").distinct()
    found = [pairs(statements, part) for part in parts]
    if kind == "or":
        return reduce(DataFrame.union, found).distinct()
    if kind == "then":
        return reduce(_then, found)
    if len(found) != 1:
        raise ValueError(f"{kind!r} takes one path, not {len(found)}")
    if kind == "back":
        return found[0].select(F.col("o").alias("s"), F.col("s").alias("o"))
    if kind == "maybe":
        every = statements.select(F.explode(F.array("s", "o")).alias("s"))
        return found[0].union(every.select("s", F.col("s").alias("o"))).distinct()
    if kind == "many":
        return _closure(found[0])
    raise ValueError(f"unknown operator {kind!r}")


def _then(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.select("s", F.col("o").alias("via")).join(second.select(F.col("s").alias("via"), "o"), "via").select("s", "o").distinct()


def _closure(step: DataFrame) -> DataFrame:
    step = new = materialize(step, "steps")
    reached = Pieces(step)
    while not new.isEmpty():
        new = materialize(_then(new, reached.all()).join(reached.all(), ["s", "o"], "left_anti"), "steps")
        reached.add(new)
    return reached.all()


def property_paths(triples: DataFrame, paths: dict[str, Path]) -> DataFrame:
    """(path, s, o): the distinct pairs of ends, as texts, of each named path.

    Statements of all graphs count together. A path may end where it started; ``maybe`` leads from every
    term to itself.
    """
    statements = materialize(terms(triples), "statements")
    found = [pairs(statements, path).select(F.lit(name).alias("path"), "s.text", F.col("o.text").alias("o")).toDF("path", "s", "o").distinct() for name, path in paths.items()]
    return reduce(DataFrame.union, found)
