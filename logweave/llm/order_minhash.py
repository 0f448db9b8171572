"""Fingerprints of texts that tell how alike they are in words and in their order (order MinHash).

A text's word sequences of fixed length are numbered by occurrence, so a repeated one counts each time.
A hash assigns every numbered sequence to a slot of the fingerprint.  Each slot takes the two with the
lowest hashes, puts them in the order they have in the text, and hashes them together.  Two texts agree in
a slot only if they share those sequences in the same order, so the share of equal slots falls with the
edits that lead from one text to the other.

Everything is column functions on one row: no text is spread over rows or shuffled for its fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.llm.tables import keep, read_corpus

# Words in a sequence; a fingerprint has 2**SLOT_BITS slots.
SEQUENCE_WORDS = 5
SLOT_BITS = 6

# The lowest 28 bits of a sequence's number hold its place in the text, the 35 above them its hash, whose first bits are the slot.
PLACE = (1 << 28) - 1
HASH = (1 << 63) - 1 - PLACE
SLOT = 1 << 63 - SLOT_BITS


def _numbered(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(HASH)).bitwiseOR(place)


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _occurrence(ordered: Column, at: Column, number: Column) -> Column:
    """How many sequences before place ``at`` have the hash of ``number``.

    Equal hashes lie side by side, so steps of falling powers of two lead back to the first.
    """
    steps = F.transform(F.sequence(F.floor(F.log2(at + 1)).cast("int"), F.lit(0), F.lit(-1)), lambda i: F.pow(F.lit(2), i).cast("int"))
    return F.aggregate(steps, F.lit(0), lambda done, step: F.when(
        F.get(ordered, at - done - step).bitwiseXOR(number) <= PLACE, done + step).otherwise(done))


def fingerprint_slots(text: Column) -> Column:
    """The filled slots of a whole text's fingerprint: numbers that hold the slot and 32 bits of its hash.

    Words are what lies between ASCII white space.  A sequence begins at every word; the last ones are shorter.  A text without
    words fills no slot.  NULL counts as empty.
    """
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5)
    words = F.array_remove(F.split(spaced, " "), "")

    def sequences(words: Column) -> Column:
        more = lambda i: (F.get(words, i + k) for k in range(1, SEQUENCE_WORDS))
        return F.transform(words, lambda word, i: _numbered(F.xxhash64(word, *more(i)), i.cast("long")))

    def occurrences(ordered: Column) -> Column:
        """Repeated sequences get a hash of their own each time."""
        again = lambda x, i: _numbered(F.xxhash64(x.bitwiseAND(F.lit(HASH)), _occurrence(ordered, i, x)), x.bitwiseAND(F.lit(PLACE)))
        return F.transform(ordered, lambda x, i: F.when(F.get(ordered, i - 1).bitwiseXOR(x) <= PLACE, again(x, i)).otherwise(x))

    def lowest(ordered: Column) -> Column:
        """The first two of each slot."""
        return F.filter(ordered, lambda x, i: (i < 2) | (F.get(ordered, i - 2).bitwiseXOR(x) >= SLOT))

    def slots(chosen: Column) -> Column:
        """One number for each slot, from the hashes of its sequences and their order in the text."""
        def joined(x: Column, after: Column) -> Column:
            second = F.xxhash64(after.bitwiseAND(F.lit(HASH)), x.bitwiseAND(F.lit(PLACE)) < after.bitwiseAND(F.lit(PLACE)))
            hashed = F.xxhash64(x.bitwiseAND(F.lit(HASH)), F.when(after.bitwiseXOR(x) < SLOT, second))
            return F.shiftleft(F.shiftright(x, 63 - SLOT_BITS), 32).bitwiseOR(F.shiftrightunsigned(hashed, 32))

        return F.array_compact(F.transform(chosen, lambda x, i: F.when(
            (i == 0) | (F.get(chosen, i - 1).bitwiseXOR(x) >= SLOT), joined(x, F.get(chosen, i + 1)))))

    ordered = F.sort_array(_with(words, sequences))
    return _with(_with(F.sort_array(_with(ordered, occurrences)), lowest), slots)


def likeness(one: Column, other: Column) -> Column:
    """Share of slots in which two fingerprints agree, of those that either fills; 1 if neither fills any."""
    slots = lambda found: F.transform(found, lambda x: F.shiftright(x, 32))
    return F.coalesce(F.try_divide(F.size(F.array_intersect(one, other)), F.size(F.array_union(slots(one), slots(other)))), F.lit(1.0))


def fingerprint_text(slots: Column) -> Column:
    """A fingerprint as text: two hex digits for each filled slot's number and eight for its hash."""
    return F.array_join(F.transform(slots, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")


def following_ids(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, next_id) of every id: the next larger one, and the smallest after the largest.  NULL ids are left out."""
    ids = docs.select(F.col(id_column).alias("id")).where("id IS NOT NULL").distinct()
    placed = keep(ids.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "document-order")
    # One row for each partition tells where the next one starts.
    parts = placed.groupBy("part").agg(F.min("id").alias("first"))
    parts = parts.select("part", F.coalesce(
        F.lead("first").over(Window.orderBy("part")), F.min("first").over(Window.partitionBy())).alias("after"))
    following = F.lead("id").over(Window.partitionBy("part").orderBy("id"))
    return placed.withColumn("next_id", following).join(F.broadcast(parts), "part").select(
        "id", F.coalesce("next_id", "after").alias("next_id"))


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one whose second half comes from the next document.

    The edited text keeps the first half of the text, and has in place of the rest as many characters from the
    beginning of the document with the next id, or all if it has fewer.  Returns (doc_id, n_chars, edited_sha256, slots, edited_slots,
    near_edited, near_next), one row for each row of ``docs``.  NULL texts count as empty.  A document without an id has no
    next one: its edited text ends after the first half, and ``near_next`` is NULL.  Of several documents with the next id, the
    one with the smallest hash stands for all.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    order = keep(following_ids(docs, id_column), "document-order")
    half = F.floor(F.length("text") / 2).cast("int")
    named = texts.where("id IS NOT NULL")  # the same for both joins below, so that its texts are shuffled once
    needed = texts.groupBy("id").agg(F.max(half).alias("needed")).join(order, "id")
    heads = named.join(needed.select(F.col("id").alias("before"), F.col("next_id").alias("id"), "needed"), "id").select(
        F.col("before").alias("id"), F.xxhash64("text").alias("version"), F.expr("left(text, needed)").alias("head"))
    heads = heads.repartition("id").groupBy("id").agg(F.min(F.struct("version", "head"))["head"].alias("head"))
    edited = F.concat(F.left("text", F.length("text") - half), F.left(F.coalesce("head", F.lit("")), half))
    rows = named.join(heads, "id", "left").unionByName(texts.where("id IS NULL").withColumn("head", F.lit("")))
    rows = rows.select("id", "text", edited.alias("edited"))
    rows = keep(rows.select("id", F.length("text").cast("long").alias("n_chars"), F.xxhash64("text").alias("version"),
                            F.sha2("edited", 256).alias("edited_sha256"), fingerprint_slots(F.col("text")).alias("slots"),
                            fingerprint_slots(F.col("edited")).alias("edited_slots")), "fingerprints")
    after = rows.groupBy("id").agg(F.min(F.struct("version", "slots"))["slots"].alias("next_slots")).join(
        order.select(F.col("id").alias("before"), F.col("next_id").alias("id")), "id").select(F.col("before").alias("id"), "next_slots")
    near_next = F.when(F.col("next_slots").isNotNull(), likeness(F.col("slots"), F.col("next_slots")))
    return rows.join(after, "id", "left").select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", "slots", "edited_slots",
        likeness(F.col("slots"), F.col("edited_slots")).alias("near_edited"), near_next.alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited text and of the next document."""
    found = compare_with_next(read_corpus(spark, root, "documents"))
    return found.select("doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("slots")).alias("fingerprint"),
                        fingerprint_text(F.col("edited_slots")).alias("edited_fingerprint"), "near_edited", "near_next")
