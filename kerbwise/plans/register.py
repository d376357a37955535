"""The organisation register: cleaning, per-code views and register diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codes import nan_to_null, number_form
from ..functions.scoring import promoter_sector
from ..functions.text import apply_name_aliases, clean_authority_name, name_match_key
from ..functions.times import stamp_processed
from ..schemas import LICENCE_COLUMNS, REGISTER_SOURCE_COLUMNS


def load_organisations(raw: DataFrame, clock=None) -> DataFrame:
    """Clean the raw register into the stored 18-column table.

    Every cell is text; a cell exactly `nan` becomes NULL. `account_name` loses its designation
    words and is lower-cased and aliased so that it can match the DfT authority list. Repeated
    rows are kept. `date_time_processed` is the run clock as `yyyy-MM-dd HH:mm:ss` text.
    """
    cols = []
    for name in REGISTER_SOURCE_COLUMNS:
        c = nan_to_null(F.col(name).cast("string"))
        if name == "account_name":
            c = apply_name_aliases(clean_authority_name(c))
        cols.append(c.alias(name))
    return stamp_processed(raw.select(*cols), clock, as_text=True)


def with_code_int(register: DataFrame, name: str = "swa_code_int") -> DataFrame:
    return register.withColumn(name, number_form(F.col("swa_code")))


def licences_by_code(register: DataFrame) -> DataFrame:
    """One register row per code number: the row with the smallest `account_name` (NULL last).

    Output: `code_int` and the four licence columns. Used to attach licences to works without
    multiplying them when a code is listed twice.
    """
    order = F.struct(
        F.col("account_name").isNull().alias("_no_name"), F.col("account_name"),
        *[F.col(c) for c in LICENCE_COLUMNS],
    )
    best = (
        with_code_int(register, "code_int")
        .where(F.col("code_int").isNotNull())
        .groupBy("code_int")
        .agg(F.min(order).alias("_best"))
    )
    return best.select("code_int", *[F.col(f"_best.{c}").alias(c) for c in LICENCE_COLUMNS])


def register_sectors(register: DataFrame) -> DataFrame:
    """Every register row with a code number as `code_int` and its `sector` (no deduplication)."""
    return with_code_int(register, "code_int").where(F.col("code_int").isNotNull()).select(
        "code_int",
        promoter_sector(*[F.col(c) for c in ("ofcom_licence", "ofgem_electricity_licence", "ofgem_gas_licence", "ofwat_licence")]).alias("sector"),
    )


def promoter_sectors(register: DataFrame) -> DataFrame:
    """Per code number: the sorted distinct sectors its register rows imply, and the row count."""
    return (
        register_sectors(register)
        .groupBy(F.col("code_int").alias("swa_code_int"))
        .agg(F.array_sort(F.collect_set("sector")).alias("sectors"), F.count(F.lit(1)).alias("rows"))
    )


def register_code_conflicts(raw: DataFrame) -> DataFrame:
    """Code numbers carried by two or more raw register rows, with the count of distinct names."""
    name = nan_to_null(F.col("account_name"))
    return (
        raw.select(number_form(nan_to_null(F.col("swa_code"))).alias("swa_code_int"), name.alias("account_name"))
        .where(F.col("swa_code_int").isNotNull())
        .groupBy("swa_code_int")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("account_name").alias("distinct_names"))
        .where(F.col("rows") >= 2)
    )


def authority_match_report(register: DataFrame, authorities: DataFrame) -> DataFrame:
    """Register authorities whose cleaned name matches no DfT authority name.

    Those authorities get no road statistics and hence no network weighting.
    """
    candidates = register.where(
        F.col("account_type").isNotNull()
        & (F.col("account_type") != F.lit("Statutory Undertaker"))
        & F.col("account_name").isNotNull()
    ).select("swa_code", "account_name", "account_type", name_match_key(F.col("account_name")).alias("_key"))
    keys = authorities.select(name_match_key(F.col("name")).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return candidates.join(keys, "_key", "left_anti").select("swa_code", "account_name", "account_type").distinct()


def resolve_successor_codes(register: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """Follow each code's chain of successor codes (`swa_code_of_new_company`) to its end.

    Pointer doubling over the (code, successor) graph: every node holds a pointer and the
    number of moves it stands for; each round joins the node table with itself on the pointer,
    so the jump length doubles and about log2(nodes) rounds resolve every chain, each round one
    equi-join (no chain is walked inside one task). A code whose chain ends at a code without
    successor is resolved; a code still short of such an end after 2^rounds >= nodes moves is
    on, or leads into, a cycle. Lineage is cut with a checkpoint every few rounds.
    """
    codes = (
        with_code_int(register, "code")
        .select("code", number_form(nan_to_null(F.col("swa_code_of_new_company"))).alias("succ"))
        .where(F.col("code").isNotNull())
    )
    starts = codes.select("code").distinct()
    # The smallest successor of each code; codes only named as successors join as chain ends.
    edges = codes.groupBy("code").agg(F.min("succ").alias("succ"))
    ends = edges.where(F.col("succ").isNotNull()).select(F.col("succ").alias("code")).distinct()
    nodes = edges.join(ends, "code", "full_outer")
    state = nodes.select(
        "code",
        F.coalesce(F.col("succ"), F.col("code")).alias("ptr"),
        F.when(F.col("succ").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("succ").isNull().alias("at_end"),   # this node is a chain end
        F.col("succ").isNull().alias("done"),     # its pointer is a chain end
    )
    state = state.checkpoint()
    total = state.count()
    rounds, reach = 0, 1
    while reach < total and not state.where(~F.col("done")).isEmpty():
        hop = state.select(F.col("code").alias("ptr"), F.col("ptr").alias("_ptr"),
                           F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        state = state.join(hop, "ptr", "left").select(
            "code",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_ptr")).alias("ptr"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("_dist")).alias("dist"),
            "at_end",
            (F.col("done") | F.col("_done")).alias("done"),
        )
        rounds += 1
        reach *= 2
        if rounds % checkpoint_every == 0:
            state = state.checkpoint()
    resolved = starts.join(state, "code", "left")
    return resolved.select(
        F.col("code").cast(T.IntegerType()).alias("swa_code_int"),
        F.when(F.col("done"), F.col("ptr")).cast(T.IntegerType()).alias("final_code"),
        F.when(F.col("done"), F.col("dist")).cast(T.IntegerType()).alias("steps"),
        (~F.col("done")).alias("in_cycle"),
    )
