"""Operators for preparing language-model training data on Spark.

Each module holds one operator on DataFrames of documents, pages or vectors,
with a function of (spark, data_dir) that applies it to a whole table:

* ``simhash``            -- near-duplicate groups by SimHash fingerprints
* ``byte_bpe``           -- byte-level BPE encoding and decoding
* ``quality_rules``      -- document statistics judged by boosted trees
* ``url_templates``      -- URL allow/block rules and learned path templates
* ``token_counts``       -- token counts of a word-level BPE vocabulary
* ``quality_classifier`` -- positive-unlabelled quality scores
* ``packing``            -- fixed-length training sequences of similar documents
* ``personal_data``      -- e-mail, address, card, phone and secret spans
* ``repeated_passages``  -- removal of long passages that occur more than once
* ``nearest_vectors``    -- exact nearest vectors by inner product
* ``vector_codes``       -- short codes for vectors by refined codebooks
* ``pair_merges``        -- word-level BPE encoding and decoding by segment trees
* ``filter_audit``       -- what each document filter removes, in every order
"""
