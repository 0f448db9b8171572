"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface and one job function
``(spark, root) -> DataFrame`` that applies it to the corpus tables stored under ``root``:

* ``mixing``: interleave sources so that every prefix keeps the target weights
* ``language_model``: score texts with a log-bilinear neural model
* ``warc``: write and read web archives without repeated payloads
* ``decontamination``: find benchmark passages through a positional inverted index
* ``token_totals``: token counts per source and language, kept up to date by signed changes
* ``nearest``: exact nearest vectors by a Voronoi join
* ``language_id``: language of a text from hyperdimensional letter profiles
* ``url_rules``: block or allow pages, also through redirects and canonical links
* ``simhash``: groups of near-duplicate texts by fingerprint distance
* ``toxicity``: toxic passages as maximum-scoring segments
* ``vector_codes``: vectors as a few bytes, through codebooks learned from all of them
* ``order_minhash``: text fingerprints that tell how many edits lie between two texts
* ``whitening``: main components of embeddings from their exact characteristic polynomial

Nothing else in the library depends on this subpackage.
"""
