"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialised to shared storage, which keeps query plans small and limits
recomputation after an executor failure to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from spinledger.operators.skew import attach
from spinledger.sources.scratch import cleans_up, materialise


def symmetrise_pairs(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Return each row twice: once unchanged and once with ``a`` and ``b`` swapped."""
    other_columns = [name for name in pairs.columns if name not in (a, b)]
    swapped = struct(col(b).alias(a), col(a).alias(b))
    return pairs.select(*other_columns, inline(array(struct(a, b), swapped)))


@cleans_up
def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``node, component, size`` for each linked node; the component id is its lowest node.

    Each iteration contracts every node into its leader: the node with the lowest sort key among
    itself and its neighbours. The sort key alternates between the node id, which collapses a star
    around a low id in one step, and its hash, which shrinks any graph, even a single long chain, by
    a constant expected factor (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges = materialise(links.select(col(a).alias("a"), col(b).alias("b")))
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialise(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialise(_contract_edges(edges, leader_mappings[-1]))

    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_leaders = leaders.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        leaders = mapping.join(final_leaders, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    leaders = materialise(leaders)
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return attach(leaders, components, ["leader"]).drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        node_hash = xxhash64(node, lit(seed)) if seed % 2 else lit(0)
        return struct(node_hash.alias("hash"), col(node).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("lot"),
    )
    return endpoints.groupBy("node").agg(F.min("lot")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    return (
        edges.filter(col("leader_a") != col("leader_b"))
        .select(
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )


@cleans_up
def ancestors(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Return ``node, ancestor``: the transitive closure of parent links, including each node itself.

    Uses pointer jumping: each iteration doubles the length of every chain by appending the chain of
    its next node. A chain is complete when that node is unknown or, in a cycle, adds no new nodes.
    """
    chains = nodes.select(
        col(node).alias("node"), array(node).alias("chain"), col(parent).alias("next")
    )
    has_next = isnotnull("next")
    while not chains.filter(has_next).isEmpty():
        next_chains = chains.toDF("next", "onward_chain", "onward_next")
        merged_chain = coalesce(array_union("chain", "onward_chain"), "chain")
        extended_chains = (
            chains.filter(has_next)
            .join(next_chains, "next", "left")
            .select(
                "node",
                merged_chain.alias("chain"),
                when(size(merged_chain) > size("chain"), col("onward_next")).alias(
                    "next"
                ),
            )
        )
        chains = materialise(chains.filter(~has_next).unionByName(extended_chains))
    return chains.select("node", explode("chain").alias("ancestor"))
