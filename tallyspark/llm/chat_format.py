"""Chat conversations as training text with a loss mask, in Spark expressions only.

Adjacent turns of one role share a header. The text is
``<|im_start|>role<|im_sep|>text<|im_end|>`` and a newline for each run of
turns, with ``<|im_sep|>`` between the texts of one run. In roles and texts a
backslash goes before each backslash and inside each ``<|``, so that no control
string can come from a text and every turn can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_table

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _merged(turns: Column) -> Column:
    """Runs of (role, texts) from turns in order: neighbours of one role join."""
    empty = F.array().cast("array<struct<role:string,texts:array<string>>>")

    def add(runs: Column, turn: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        joined = F.struct(turn["role"].alias("role"),
                          F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        return F.when(
            last["role"] == turn["role"],
            F.concat(F.slice(runs, F.lit(1), F.size(runs) - 1), F.array(joined))
        ).otherwise(F.concat(runs, F.array(
            F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts")))))

    return F.aggregate(turns, empty, add)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows go by
    ``turn`` (null first), ties by role and text. Repeated rows are turns of
    their own. A null role or text counts as empty. Returns ``conv_id``,
    ``formatted`` and ``loss_mask``: the 1-based start and length, in
    characters, of each text that ``learn_role`` says.
    """
    runs = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(
            escaped(t["role"]).alias("role"), escaped(t["text"]).alias("text"))))
        .withColumn("runs", _merged(F.col("turns"))))

    def block(run: Column) -> Column:
        return F.concat(F.lit(START), run["role"], F.lit(SEP), F.array_join(run["texts"], SEP), F.lit(END))

    # Pieces as they stand in the text, each with the length of what precedes its words.
    pieces = F.flatten(F.transform("runs", lambda run: F.transform(run["texts"], lambda text, i: F.struct(
        (run["role"] == learn_role).alias("learn"), F.char_length(text).alias("length"),
        F.when(i > 0, len(SEP)).otherwise(len(START + SEP) + F.char_length(run["role"])).alias("lead"),
        F.when(i == F.size(run["texts"]) - 1, len(END)).otherwise(0).alias("tail")))))
    start = F.struct(F.lit(1).alias("at"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    mask = F.aggregate(
        pieces, start,
        lambda acc, p: F.struct(
            (acc["at"] + p["lead"] + p["length"] + p["tail"]).alias("at"),
            F.when(p["learn"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + p["lead"]).alias("start"), p["length"].alias("length")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return runs.select("conv_id", F.array_join(F.transform("runs", block), "").alias("formatted"),
                       mask.alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted text, in order."""
    runs = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda run: run != "")

    def turns(run: Column) -> Column:
        parts = F.split(F.substr(run, F.lit(len(START) + 1)), r"<\|im_sep\|>")
        return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), lambda text: F.struct(
            unescaped(parts[0]).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(runs, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and digests what can be read back from the result."""
    formatted = format_conversations(turns)
    read = F.transform(read_turns(F.col("formatted")),
                       lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform("loss_mask", lambda span: unescaped(
        F.substr("formatted", span["start"], span["length"]))), "")
    return (formatted.withColumn("read", read).withColumn("loss", loss)
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("read", ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))


def conversation_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every conversation, formatted as training text."""
    return conversation_digests(read_table(spark, tables_dir, "conversations"))
