"""Training examples from conversations: one per reply, with all that came before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY = "assistant"

# A reply is its text and END. Any other turn is OPEN, its role, SPEAKS, its
# text and CLOSE.
OPEN, SPEAKS, CLOSE, END = "[INST]", "[SAYS]", "[/INST]", "</s>"
CONTROL = r"([<\[])(/?(?:INST\]|SAYS\]|s>))"


def escaped(text: str) -> str:
    """SQL for `text` (an SQL expression) without control strings, to be undone by unescaped()."""
    return rf"regexp_replace(replace(coalesce({text}, ''), r'\', r'\\'), r'{CONTROL}', r'$1\\$2')"


def unescaped(text: str) -> str:
    return rf"regexp_replace({text}, r'(?s)\\(.)', '$1')"


def reply_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn: all turns up to it, only its text trainable.

    Reads conv_id, turn, role and text. Turns are sorted by turn (NULL first),
    then role and text, so ties and repeated rows have a fixed order; NULL roles and
    texts count as empty. Turns after the last reply (all turns where there
    is none) follow in a last example with nothing trainable, so that no text
    is lost. Returns conv_id, example (from 1), text, and the place of the
    trainable part as loss_start (from 0) and loss_chars.

    Control strings inside texts and roles are broken by a backslash.
    """
    marked = (f"transform(array_sort(collect_list(struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text))), "
              f"t -> if(t.role = '{REPLY}', "
              f"named_struct('reply', true, 'open', '', 'body', {escaped('t.text')}, 'close', '{END}'), "
              f"named_struct('reply', false, 'open', concat('{OPEN}', {escaped('t.role')}, '{SPEAKS}'), "
              f"'body', {escaped('t.text')}, 'close', '{CLOSE}')))")
    ends = "filter(sequence(1, size(turns)), i -> turns[i - 1].reply OR i = size(turns))"
    text = "array_join(transform(slice(turns, 1, upto), t -> concat(t.open, t.body, t.close)), '')"
    loss = "if(turns[upto - 1].reply, length(turns[upto - 1].body), 0)"
    return (turns.groupBy("conv_id").agg(F.expr(marked).alias("turns"))
            .select("conv_id", "turns", F.posexplode(F.expr(ends)).alias("example", "upto"))
            .select("conv_id", (F.col("example") + 1).alias("example"), F.expr(text).alias("text"),
                    F.expr(loss).alias("loss_chars"), F.expr("length(turns[upto - 1].close)").alias("after"))
            .select("conv_id", "example", "text",
                    (F.length("text") - F.col("after") - F.col("loss_chars")).alias("loss_start"), "loss_chars"))


def read_turns(text: str) -> str:
    """SQL for the turns (role, text) that a formatted text holds, unescaped."""
    other = rf"\[INST\](.*?)\[SAYS\](.*?)\[/INST\]"
    one = f"(?s)(?:{other}|(.*?)</s>)"
    return (f"transform(regexp_extract_all({text}, r'{one}', 0), t -> if(startswith(t, '{OPEN}'), "
            f"named_struct('role', {unescaped(f'''regexp_extract(t, r'(?s){other}', 1)''')}, "
            f"'text', {unescaped(f'''regexp_extract(t, r'(?s){other}', 2)''')}), "
            f"named_struct('role', '{REPLY}', 'text', {unescaped(f'substring(t, 1, length(t) - {len(END)})')})))")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, to compare with its source.

    Returns conv_id; n_turns and turns_sha256 (role, line feed, text, line
    feed per turn) of the conversation read back from its last example;
    loss_chars and loss_sha256 of all trainable text, in order; and
    formatted_chars, the length of all its examples.
    """
    trained = F.expr(unescaped("substring(text, loss_start + 1, loss_chars)"))
    whole = (examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"))
        .select("conv_id", "formatted_chars", F.expr(read_turns("text")).alias("turns"),
                F.expr("array_join(trained.text, '')").alias("trained")))
    return whole.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.expr(r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"), 256)
        .alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
