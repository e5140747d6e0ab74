"""Candidate pair generation by prefix filtering over groups of shingle sets with the same size and prefix.

The grouping follows Bouros, Ge and Mamoulis (2012). Shingles are ordered by ascending frequency, and
two similar sets must share one of their first few shingles, the prefix. A singleton shingle occurs in
only one set and can never match, so it is treated as a placeholder in the prefix. Near duplicates that
differ only in their unique words therefore have the same prefix and are filtered as one group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    explode,
    floor,
    least,
    min_by,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from holdfast.operators.skew import salted_join
from holdfast.session import written_out

_PROBE_COLUMN_ALIASES = {
    name: f"other_{name}" for name in ("group", "component", "size", "most_common")
} | {"node": "other"}


def prefix_length(size: Column, percent: int) -> Column:
    """Return one more than the maximum number of a set's shingles that a similar set can be missing."""
    return floor(size.cast("bigint") * (100 - percent) / 100) + 1


@dataclass(frozen=True)
class PrefixGroups:
    """Prefix index: ``members`` maps each ``node`` to its ``group``, and ``entries`` lists each group's prefix shingles.

    An entry also has the group's ``size`` and ``most_common``, an upper bound on the overlap with another
    set if this ``shingle`` is the first they share. A member's ``crowd`` is the number of sets containing
    the most frequent shingle in its prefix. Sets whose prefix has only singleton shingles are excluded.
    """

    members: DataFrame
    entries: DataFrame
    percent: int

    @classmethod
    def of(cls, shingle_sets: DataFrame, percent: int) -> PrefixGroups:
        """Build the groups from rows of ``node`` and ``shingles``. A node may have several rows."""
        hashed_sets = shingle_sets.withColumns(
            {"set": xxhash64("shingles"), "size": F.size("shingles")}
        )
        postings = hashed_sets.select(
            explode("shingles").alias("shingle"), "node", "set", "size"
        )
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter(col("holders") > 1)
        )
        rarest_first = sort_array(collect_set(struct("holders", "shingle"))).alias(
            "shared"
        )
        sorted_sets = (
            salted_join(postings, shared_shingles, ["shingle"])
            .groupBy("node", "set", "size")
            .agg(rarest_first)
        )
        shared_prefix_length = prefix_length(col("size"), percent) - (
            col("size") - F.size("shared")
        )
        prefix = F.slice("shared", 1, shared_prefix_length.cast("int"))
        prefixes = written_out(
            sorted_sets.filter(shared_prefix_length > 0).select(
                "node",
                xxhash64("size", prefix["shingle"]).alias("group"),
                col("size").cast("bigint"),
                prefix["shingle"].alias("prefix"),
                array_max(prefix["holders"]).alias("crowd"),
            )
        )

        # A hash collision between two groups is harmless: their members only gain each other's candidates.
        groups = prefixes.select("group", "size", "prefix").distinct()
        num_singletons = prefix_length(col("size"), percent) - F.size("prefix")
        entries = groups.select(
            "group",
            "size",
            num_singletons.alias("blanks"),
            posexplode("prefix").alias("at", "shingle"),
        )
        max_overlap = (col("size") - col("blanks") - col("at")).alias("most_common")
        entries = written_out(entries.select("shingle", "group", "size", max_overlap))
        return cls(prefixes.select("node", "group", "crowd"), entries, percent)

    def likely_pairs(self) -> DataFrame:
        """Return a few candidate pairs (``node``, ``other``) per set, enough to recover most of the connectivity.

        A shingle's hub is the group with that shingle earliest in its prefix. Each set is paired with
        the lowest node of its own group and of every hub that passes the filters.
        """
        hub_order = struct(col("size") - col("most_common"), "size", "group")
        hub = min_by(struct("group", "size", "most_common"), hub_order).alias("hub")
        hubs = (
            self.entries.groupBy("shingle")
            .agg(hub)
            .select("shingle", "hub.*")
            .withColumnsRenamed(_PROBE_COLUMN_ALIASES)
        )
        hub_pairs = (
            salted_join(self.entries, hubs, ["shingle"])
            .filter(self._may_link())
            .select("group", "other_group")
        )
        representatives = self.members.groupBy("group").agg(F.min("node").alias("node"))
        group_pairs = written_out(
            hub_pairs.union(representatives.select("group", "group")).distinct()
        )
        representative_pairs = salted_join(
            group_pairs,
            representatives.withColumnsRenamed(_PROBE_COLUMN_ALIASES),
            ["other_group"],
        )
        return _deduplicate_pairs(
            salted_join(self.members, representative_pairs, ["group"])
        )

    def all_pairs(self) -> DataFrame:
        """Return every candidate pair with ``other`` < ``node`` whose groups pass the filters."""
        matches = salted_join(
            self.entries,
            self.entries.withColumnsRenamed(_PROBE_COLUMN_ALIASES),
            ["shingle"],
        )
        group_pairs = (
            matches.filter(self._may_link()).select("group", "other_group").distinct()
        )
        other_members = self.members.drop("crowd").withColumnsRenamed(
            _PROBE_COLUMN_ALIASES
        )
        probes = salted_join(other_members, group_pairs, ["other_group"])
        return _deduplicate_pairs(
            salted_join(self.members, probes, ["group"]).filter(
                col("other") < col("node")
            )
        )

    def open_entries(self, assignments: DataFrame) -> DataFrame:
        """Return the entries whose shingle spans several components, once per ``component`` of the group's members."""
        entries = salted_join(
            assignments.select("group", "component").distinct(), self.entries, ["group"]
        )
        shingle_flags = entries.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("is_open")
        )
        return written_out(
            salted_join(entries, shingle_flags.filter("is_open"), ["shingle"], "semi")
        )

    def foreign_pairs(
        self, entries: DataFrame, assignments: DataFrame, probes: DataFrame
    ) -> DataFrame:
        """Pair each of the ``probes``, as ``other``, with every candidate ``node`` in a different component.

        A probe is paired only with larger sets, or equal-sized sets in a component with a higher id. It is first
        filtered against per-component bounds, so its own component is skipped cheaply regardless of size.
        """
        join_keys = ["group", "component"]
        probe_entries = entries.join(
            probes.select(*join_keys).distinct(), join_keys, "semi"
        ).withColumnsRenamed(_PROBE_COLUMN_ALIASES)
        component_bounds = entries.groupBy("shingle", "component").agg(
            F.min("size").alias("size"), F.max("most_common").alias("most_common")
        )
        is_cross_component = col("component") != col("other_component")
        component_matches = salted_join(
            probe_entries.filter(self._may_seek()), component_bounds, ["shingle"]
        ).filter(is_cross_component & self._may_link())
        matches = salted_join(
            entries,
            component_matches.drop("size", "most_common"),
            ["shingle", "component"],
        )
        sorts_after_probe = struct("size", "component") > struct(
            col("other_size").alias("size"), "other_component"
        )
        probe_keys = [_PROBE_COLUMN_ALIASES[name] for name in join_keys]
        key_pairs = (
            matches.filter(sorts_after_probe & self._may_link())
            .select(*join_keys, *probe_keys)
            .distinct()
        )
        expanded = salted_join(
            probes.select("node", *join_keys).withColumnsRenamed(_PROBE_COLUMN_ALIASES),
            key_pairs,
            probe_keys,
        )
        return _deduplicate_pairs(
            salted_join(assignments.select("node", *join_keys), expanded, join_keys)
        )

    def _may_link(self) -> Column:
        """Apply the size and positional filters: the maximum possible overlap must reach the required overlap."""
        max_overlap = least("most_common", "other_most_common")
        return (100 + self.percent) * max_overlap >= self.percent * (
            col("size") + col("other_size")
        )

    def _may_seek(self) -> Column:
        return (100 + self.percent) * col(
            "other_most_common"
        ) >= 2 * self.percent * col("other_size")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return written_out(
        pairs.filter(col("node") != col("other")).select("node", "other").distinct()
    )
