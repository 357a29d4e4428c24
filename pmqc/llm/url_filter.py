"""URL filters that judge every capture by the list of its own time.

A block or allow list changes: hosts are added and removed on dated entries.
The entries of a host become validity intervals, and an as-of join gives each
capture of a page the entry that was active when it was fetched. An entry for
``example.org`` also covers ``a.example.org``; the entry of the longest host
that covers a capture and is active wins.

How it scales
  * Each distinct host meets the timelines of the entries that cover it. The
    changes of a host are few and travel as one array, so the as-of step is a
    lookup in the capture's own row: no capture is sorted, and none meets an
    entry of another host.
  * The one join on captures is by host and can be split by the engine, so a hot
    host needs no task of its own. Lists are not broadcast by hint and may have
    any size.

Defined cases
  * A change takes effect at its own time stamp. Of changes of a host at the
    same time the stricter one counts: block before allow before remove.
  * A capture without a host or a fetch time, and one before any entry, is
    allowed with no entry. Entries without host, time or action are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmqc.llm.tables import saved

HOST = "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
ACTIONS = ("remove", "allow", "block")


def host_of(url: Column) -> Column:
    return F.nullif(F.lower(F.rtrim(F.regexp_extract(url, HOST, 1), F.lit("."))), F.lit(""))


def suffixes(host: Column) -> Column:
    """The host and its parent domains, but for the top-level one."""
    parts = F.split(host, "\\.")
    size = F.size(parts)
    return F.transform(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), lambda i: F.array_join(F.slice(parts, i, size), "."))


def intervals(entries: DataFrame) -> DataFrame:
    """(host, action, valid_from, valid_to) from dated (host, action, changed_at) entries.

    ``valid_to`` is the time of the host's next change, or null.
    """
    rank = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    changes = (
        entries.select(F.lower("host").alias("host"), "action", F.col("changed_at").alias("valid_from"))
        .where(F.col("host").isNotNull() & F.col("valid_from").isNotNull() & (rank > 0))
        .groupBy("host", "valid_from")
        .agg(F.max_by("action", rank).alias("action"))
    )
    # The changes of one host are few, however many captures it has.
    history = changes.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("valid_from", "action"))).alias("history"))
    return history.select("host", "history", F.posexplode("history").alias("i", "e")).select(
        "host", "e.action", "e.valid_from", F.get("history", F.col("i") + 1)["valid_from"].alias("valid_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """(page_id, url, fetched_at, host, entry, action, valid_from, allowed), a row per capture."""
    active = intervals(entries).where("action <> 'remove'")
    rules = active.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("valid_from", "valid_to", "action"))).alias("rules"))
    hosts = captures.select(host_of(F.col("url")).alias("host")).where("host is not null").distinct()
    # Each distinct host gets the timelines of all entries that cover it, the longest first.
    covered = (
        hosts.select("host", F.posexplode(suffixes(F.col("host"))).alias("depth", "entry"))
        .join(rules.withColumnRenamed("host", "entry"), "entry")
        .groupBy("host")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "entry", "rules"))).alias("timelines"))
        .withColumnRenamed("host", "_host")
    )
    # As a table of its own the timelines can be joined with a hot host in several tasks.
    covered = saved(covered, "timelines")
    at = F.col("fetched_at")
    live = lambda r: (r["valid_from"] <= at) & (r["valid_to"].isNull() | (at < r["valid_to"]))
    found = F.filter(
        F.transform("timelines", lambda t: F.struct(t["entry"].alias("entry"), F.get(F.filter(t["rules"], live), F.lit(0)).alias("rule"))),
        lambda t: t["rule"].isNotNull(),
    )
    rows = captures.select(F.col(id_col).alias("page_id"), "url", "fetched_at", host_of(F.col("url")).alias("host"))
    best = F.get("found", F.lit(0))
    return (
        rows.join(covered, rows["host"] == covered["_host"], "left")
        .withColumn("found", found)
        .select(
            "page_id", "url", "fetched_at", "host",
            best["entry"].alias("entry"), best["rule"]["action"].alias("action"), best["rule"]["valid_from"].alias("valid_from"),
            F.coalesce(best["rule"]["action"] != "block", F.lit(True)).alias("allowed"),
        )
    )
