"""Finding benchmark passages in documents by a prefix-filtered set join, with built-in functions only.

An item is cut into windows of consecutive words, and a window is the set of its shingles with their places. A
stretch of a document contains a window if it has the required share of those shingles in the same places. It must
then have one of the window's rarest few, its prefix (Chaudhuri, Ganti and Kaushik, 2006), so only these are joined.
A match is dropped if the window would not fit the document around it, and the rest are verified word by word.

The documents are scanned twice: once to count how rare each benchmark shingle is, once to join. Their texts are
never shuffled, whatever the size of the benchmark.
"""

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    asc_nulls_first,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from caretally.llm.joins import skew_join, anti_join
from caretally.llm.tables import with_column_evaluated_once, select_texts, text_or_empty
from caretally.runtime import materialize_as_table

# All of ASCII but letters and digits parts words.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_BITMAP_ADDRESS_BITS = 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_percent: int = 100,
) -> DataFrame:
    """Give each document's ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``passages``.

    ``benchmark`` has ``item_id`` and ``text``. Words are compared with A-Z lower-cased. An item shorter than
    ``window_words`` is one window. With ``min_percent`` at 100 a window must occur word for word; below, that share
    of its shingles is enough, so a few replaced words do not hide it. ``passages`` are the occurrences by ``start``
    and ``length`` in words, ``n_hit`` counts the words inside any, and ``item_ids`` are sorted as text.

    A null or empty text has no words, and such an item no window. Texts of any length are searched whole. Rows that
    share a ``doc_id``, null included, give one row with the passages of all and the words of the longest. Repeated
    items count once; an item without an id hits words but is not named. Either table may be empty. Other columns
    are ignored.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Windows and shingles need a word at least, and the share must be 1 to 100 per cent."
        )
    shingles = _window_shingles(benchmark, window_words, shingle_words)
    widths = sorted(
        row.width for row in shingles.select("width").distinct().collect()
    ) or [shingle_words]
    places = _document_shingles(docs, widths)
    prefixes = _select_prefix_shingles(shingles, places, min_percent)

    # Only the words around a place travel with it, so a shuffled row stays small however long its document is.
    reach = least("place", lit(window_words - 1))
    nearby = F.slice("words", col("place") - reach + 1, reach + window_words)
    places = _prefilter_by_bitmap(places, prefixes).select(
        "doc_id", "n_words", "place", "shingle", nearby.alias("nearby")
    )
    matches = skew_join(places, prefixes, ["shingle"], ["doc_id", "place"], "left")

    start = col("place") - col("offset")
    length = size("window")
    fits = (start >= 0) & (start + length <= col("n_words"))
    occurs = when(
        fits,
        _meets_containment_threshold(
            F.slice("nearby", reach - col("offset") + 1, length), min_percent
        ),
    )
    passage = when(occurs, struct(start.alias("start"), length.alias("length")))
    found = matches.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        sort_array(
            array_distinct(flatten(collect_set(when(occurs, col("item_ids")))))
        ).alias("item_ids"),
        sort_array(collect_set(passage)).alias("passages"),
    )
    covered = transform(
        "passages", lambda hit: sequence(hit.start, hit.start + hit.length - 1)
    )
    n_hit = size(array_distinct(flatten(covered))).cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "passages"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """The rows of the documents in which ``find_contamination`` hits no word, with all their columns.

    Rows without an id are each judged by their own text.
    """
    # Without ids, a passage that very many items share costs no more than any other.
    unnamed = benchmark.select(lit(None).alias("item_id"), "text")
    identity = coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))
    key = f"key_{uuid.uuid4().hex}"
    found = find_contamination(
        docs.select(identity.alias("doc_id"), "text"), unnamed, **options
    )
    contaminated = found.where(col("n_hit") > 0).select(col("doc_id").alias(key))
    return anti_join(docs.withColumn(key, identity), contaminated).drop(key)


def _words() -> Column:
    spaced = translate(
        text_or_empty(),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(spaced, " "), "")


def _hash_shingle(words: str, place: str, width: Column, widest: int) -> Column:
    """The hash of ``width`` words. A collision costs a verification and nothing else."""
    return xxhash64(
        width,
        *(when(width > step, get(words, col(place) + step)) for step in range(widest)),
    )


def _window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Each distinct ``window`` with its ``item_ids``, once per ``shingle`` and that shingle's ``offset`` in it."""
    items = with_column_evaluated_once(
        benchmark.select(col("item_id").cast("string"), "text"), "words", _words()
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = (
        items.where(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("width", least(size("window"), lit(shingle_words)))
        .withColumn("offset", explode(sequence(lit(0), size("window") - col("width"))))
        .withColumn(
            "shingle", _hash_shingle("window", "offset", col("width"), shingle_words)
        )
    )
    return materialize_as_table(windows)


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """One row per ``place`` and width. The place after a document's last word stands for the document itself."""
    worded = with_column_evaluated_once(
        select_texts(docs), "words", _words()
    ).withColumn("n_words", size("words"))
    places = worded.withColumn("place", explode(sequence(lit(0), "n_words")))
    shingles = [
        when(_is_document_sentinel(), xxhash64("doc_id")).otherwise(
            _hash_shingle("words", "place", lit(width), width)
        )
        for width in widths
    ]
    return places.withColumn(
        "shingle", shingles[0] if len(widths) == 1 else explode(array(*shingles))
    )


def _is_document_sentinel() -> Column:
    return col("place") == col("n_words")


def _prefilter_by_bitmap(places: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop nearly all places whose shingle is not wanted, by a broadcast bitmap of at most 2**20 words."""
    word = shiftrightunsigned("shingle", 64 - _BITMAP_ADDRESS_BITS).alias("bitmap_word")
    first, second = (
        shiftright("shingle", shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    one = lit(1).cast("long")
    mask = call_function("shiftleft", one, first).bitwiseOR(
        call_function("shiftleft", one, second)
    )
    bitmap = broadcast(wanted.groupBy(word).agg(bit_or(mask).alias("bits")))
    probed = places.select("*", word).join(bitmap, "bitmap_word", "left")
    return probed.where(
        (col("bits").bitwiseAND(mask) == mask) | _is_document_sentinel()
    ).select(*places.columns)


def _select_prefix_shingles(
    shingles: DataFrame, places: DataFrame, min_percent: int
) -> DataFrame:
    """The shingles of each window that no occurrence can lack all of, with their ``uses`` in the corpus."""
    frequencies = (
        _prefilter_by_bitmap(places, shingles)
        .groupBy("shingle")
        .agg(count("*").alias("uses"))
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("uses"), "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(rarest_first)
    )
    in_prefix = col("rank") <= _shingle_count() - _min_shared_shingles(min_percent) + 1
    return materialize_as_table(
        ranked.where(in_prefix & isnotnull("uses")).drop("rank")
    )


def _shingle_count() -> Column:
    return size("window") - col("width") + 1


def _min_shared_shingles(min_percent: int) -> Column:
    return ceil(_shingle_count() * min_percent / 100)


def _meets_containment_threshold(stretch: Column, min_percent: int) -> Column:
    if min_percent == 100:
        return stretch == col("window")
    width = col("width")
    starts = sequence(lit(1), _shingle_count())
    shared = F.filter(
        starts,
        lambda start: F.slice(stretch, start, width) == F.slice("window", start, width),
    )
    return size(shared) >= _min_shared_shingles(min_percent)
