"""Round-trip digests for verifying that chat formatting is lossless."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, length, lit, transform

from reeltally.llm.chat import format_whole_chats, extract_loss_texts, parse_turns


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss span text parsed from the output.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each role and text, newline-terminated),
    `loss_chars`, `loss_sha256` and `formatted_chars`. Edge cases are handled as in `format_chats`.

    SHA-256 cannot be combined from partial hashes, so each conversation must fit in one Spark
    string (2 GB). A longer one fails the job rather than being truncated; `format_chats` has no
    such limit.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    round_trip_df = format_whole_chats(turns).select(
        "conv_id",
        transform(parse_turns(col("text")), serialize_turn).alias("lines"),
        array_join(extract_loss_texts(col("text"), col("loss")), "").alias("learned"),
        length("text").cast("long").alias("formatted_chars"),
    )
    return round_trip_df.selectExpr(
        "conv_id",
        "bigint(size(lines)) AS n_turns",
        "sha2(array_join(lines, ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
    )
