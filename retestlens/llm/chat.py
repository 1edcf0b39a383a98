"""Chat formatting with typed content parts.

A turn's content is a list of typed parts. A visitor flattens them in order:
text is escaped and kept, an image, audio clip or document becomes a
placeholder, and its reference and the number of tokens that the placeholder
will expand to are recorded. The template wraps each turn in control strings

    <|turn|>ROLE<|body|>CONTENT<|end|>

and texts cannot forge them: a control string inside a text gets a backslash
after its first character (``<|end|>`` becomes ``<\\|end|>``), one more where
backslashes already stand there, and :func:`unescape` takes exactly that one out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

#: Beginnings of control strings, this template's and those of other common ones: ``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``.
CONTROL = r"(\||/?s>|/?INST\])"

#: The type of one content part; only the fields that a kind needs are filled.
PART_TYPE = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

IMAGE_PATCH, AUDIO_TOKENS_PER_SECOND, TOKENS_PER_PAGE = 14, 25, 600


def escape(c: Column) -> Column:
    return F.regexp_replace(c, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(c: Column) -> Column:
    return F.regexp_replace(c, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def text_parts(text: Column) -> Column:
    """Plain text as a list of one text part; null text is empty."""
    fields = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            F.coalesce(text, F.lit("")).alias("text"),
            *[F.lit(None).cast(kind).alias(name) for name, kind in fields.items()],
        )
    )


def part_tokens(p: Column) -> Column:
    """Tokens that a part's placeholder expands to: image patches, audio frames or pages; at least one."""
    patches = F.ceil(p["width"] / IMAGE_PATCH) * F.ceil(p["height"] / IMAGE_PATCH)
    count = (
        F.when(p["kind"] == "image", patches)
        .when(p["kind"] == "audio", F.ceil(p["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(p["kind"] == "document", p["pages"].cast("long") * TOKENS_PER_PAGE)
    )
    return F.greatest(F.coalesce(count, F.lit(1)), F.lit(1)).cast("long")


def flatten_parts(parts: Column) -> Column:
    """The content string: escaped texts and placeholders in part order; a part of unknown kind counts as a document.

    Neighbouring texts are joined before they are escaped, so they cannot make up a control string together.
    """

    def visit(seen: Column, p: Column) -> Column:
        kind = F.when(p["kind"].isin("image", "audio"), p["kind"]).otherwise("document")
        is_text = p["kind"].eqNullSafe("text")
        done = F.when(is_text, seen["done"]).otherwise(F.concat(seen["done"], escape(seen["open"]), F.lit("<|"), kind, F.lit("|>")))
        return F.struct(done.alias("done"), F.when(is_text, F.concat(seen["open"], F.coalesce(p["text"], F.lit("")))).otherwise("").alias("open"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escape(seen["open"])))


def format_chats(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts: Column | None = None,
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: id, ``turns``, ``attachments`` and ``placeholder_tokens``.

    ``parts`` is a column of type ``array<PART_TYPE>``; by default the ``text``
    column is one text part. ``turns`` holds each formatted turn in order, with
    the characters under the loss mask as ``loss_start`` (from 0) and
    ``loss_chars``: the content of the trained role, without its control
    strings. The formatted conversation is their concatenation
    (:func:`formatted`). ``attachments`` lists kind, reference and tokens of
    each placeholder in order.

    Null roles and texts are empty; turns of equal number are ordered by role
    and then content, repeated rows stay as repeated turns, a null id is a
    conversation of its own, and other columns are ignored. A conversation is
    one row, so it has to fit into a task; turns are formatted before the
    shuffle, which carries nothing else.
    """
    parts = text_parts(F.col("text")) if parts is None else parts
    role = F.coalesce(F.col(role_col), F.lit(""))
    head = F.concat(F.lit(TURN), escape(F.col("_role")), F.lit(BODY))
    is_trained = F.col("_role") == trained_role
    files = F.transform(
        F.filter("_parts", lambda p: ~p["kind"].eqNullSafe("text")),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), part_tokens(p).alias("tokens")),
    )
    rows = (
        turns.select(F.col(id_col), F.col(turn_col).alias("_turn"), role.alias("_role"), parts.alias("_parts"))
        .withColumn("_body", F.coalesce(flatten_parts(F.col("_parts")), F.lit("")))
        .select(
            id_col,
            F.struct(
                F.col("_turn").alias("turn"),
                F.concat(head, "_body", F.lit(END)).alias("text"),
                F.length(head).alias("loss_start"),
                F.when(is_trained, F.length("_body")).otherwise(0).alias("loss_chars"),
                F.coalesce(files, F.array().cast("array<struct<kind:string,ref:string,tokens:bigint>>")).alias("files"),
            ).alias("_row"),
        )
    )
    grouped = rows.groupBy(id_col).agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    attachments = F.flatten(F.transform("_rows", lambda r: r["files"]))
    return grouped.select(
        id_col,
        F.transform(
            "_rows",
            lambda r: F.struct(r["text"].alias("text"), r["loss_start"].alias("loss_start"), r["loss_chars"].alias("loss_chars")),
        ).alias("turns"),
        attachments.alias("attachments"),
    ).withColumn(
        "placeholder_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda a, f: a + f["tokens"])
    )


def formatted(turns: str | Column = "turns") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(turns, lambda t: t["text"]), "")


def read_turns(turns: str | Column = "turns") -> Column:
    """Role and text of each turn, read back from the formatted text."""

    def read(t: Column) -> Column:
        inner = F.substring(t["text"], F.lit(len(TURN) + 1), F.length(t["text"]) - len(TURN) - len(END))
        role = F.substring_index(inner, BODY, 1)
        body = F.substring(inner, F.length(role) + len(BODY) + 1, F.length(inner))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(turns, read)


def read_loss_text(turns: str | Column = "turns") -> Column:
    """All text under the loss mask, unescaped and joined without separators."""
    return F.array_join(
        F.transform(turns, lambda t: unescape(F.substring(t["text"], t["loss_start"] + 1, t["loss_chars"]))), ""
    )


def chat_digest(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Counts and digests of formatted chats, all read back from the formatted turns, to compare them with their source."""
    told = F.array_join(F.transform(read_turns(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), told.alias("_told"), read_loss_text().alias("_loss"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + F.length(t["text"])).alias("formatted_chars"),
        "placeholder_tokens",
    ).select(
        id_col,
        "n_turns",
        F.sha2("_told", 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "placeholder_tokens",
    )
