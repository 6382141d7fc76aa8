"""Allow or block pages by rules on hosts and paths, as a sort-merge range join.

With its labels reversed, a host sorts next to its subdomains, and a rule's host
covers one interval of sorted pages. A sweep over pages and rules in that order
keeps the rules whose interval it is in on a stack, outermost first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomforge.llm.ranges import range_number
from bomforge.llm.storage import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Behind every key that starts with the same host.
LAST = "\U0010ffff"


def host_of(url: Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class ActiveRules:
    """The stack of rules whose hosts enclose the current place in the sorted order."""

    def __init__(self):
        self.stack: list[tuple[str, dict[str, str], set[int]]] = []

    def move_to(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, verdict: str) -> None:
        self.move_to(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, set()))
        _, verdicts, lengths = self.stack[-1]
        # Of equal rules the strictest counts.
        verdicts[path] = max(verdicts.get(path, verdict), verdict)
        lengths.add(len(path))

    def longest(self, path: str) -> tuple[str, str, str] | None:
        """Host key, path and verdict of the longest rule that fits the current host and ``path``."""
        best = None
        for key, verdicts, lengths in self.stack:
            fits = [n for n in lengths if n <= len(path) and path[:n] in verdicts]
            if fits and (best is None or len(key) + max(fits) >= len(best[0]) + len(best[1])):
                best = key, path[:max(fits)], verdicts[path[:max(fits)]]
        return best


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", *, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """The longest rule that fits each page, and its verdict.

    ``rules`` has host, path and verdict ('allow' or 'block'); a rule fits its
    host and all subdomains, if the page's path starts with the rule's. Returns
    one row for each row of ``pages``: id, host, path, rule (host and path; null
    if none fits) and verdict (``default`` if none fits). A url that is null or
    has no '://' has an empty host and path. Of two rules of equal length the
    one with the longer host wins, of equal rules 'block'.
    """
    parsed = checkpointed(pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"),
                                       path_of(F.col(url_col)).alias("path")))
    # Equal urls are judged once, however many pages have them.
    places = parsed.select("host", "path").distinct().withColumn("key", F.concat(host_key(F.col("host")), "path"))
    ranges = 2 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = range_number(places, "key", ranges)
    nothing = F.lit(None).cast("string")
    asked = places.select(number("key").alias("range"), "key", F.lit(1).alias("asks"), "host", "path", nothing.alias("verdict"))
    clean = rules.where("host IS NOT NULL AND verdict IS NOT NULL").select(
        F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    keyed = clean.withColumn("key", host_key(F.col("host")))
    # A rule goes to every range that its interval touches.
    given = keyed.withColumns({"from": number("key"), "to": number(F.concat("key", F.lit(LAST)))}).select(
        F.explode(F.sequence("from", "to")).alias("range"), "key", F.lit(0).alias("asks"), "host", "path", "verdict")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active, here = ActiveRules(), None
        for batch in batches:
            out = []
            for range_, key, asks, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if range_ != here:
                    active, here = ActiveRules(), range_
                if not asks:
                    active.add(key, path, verdict)
                    continue
                active.move_to(key)
                found = active.longest(path)
                rule = found and ".".join(reversed(found[0][:-1].split("."))) + found[1]
                out.append({"host": host, "path": path, "rule": rule, "verdict": found[2] if found else default})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([(c, pa.string()) for c in (
                "host", "path", "rule", "verdict")]))

    judged = asked.union(given).repartition("range").sortWithinPartitions("range", "key", "asks").mapInArrow(
        sweep, "host string, path string, rule string, verdict string")
    return parsed.join(judged, ["host", "path"]).select(id_col, "host", "path", "rule", "verdict")
