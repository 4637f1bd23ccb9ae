"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames:

* ``packing``         -- fill fixed-length token sequences with a controlled source mixture.
* ``merkle``          -- fingerprints of texts as hash trees that also locate edits.
* ``quality``         -- text-quality classifier on hashed word n-grams.
* ``chat_format``     -- chat template with reversible escaping and a loss mask.
* ``language_id``     -- language prediction by byte-context compression models.
* ``mixing``          -- document rates that bring domains to target weights.
* ``topk_index``      -- exact top-k inner-product search over impact-ordered postings.
* ``warc``            -- deterministic sharded web-archive writer and reader.
* ``jaccard_join``    -- near-duplicate components under a shingle-set similarity.
* ``token_count``     -- token counts by byte-pair merging without building ids.
* ``whitening``       -- embeddings along the leading components of their exact covariance.
* ``lexical_search``  -- the best documents for each query text by exact term weights.
* ``contamination``   -- benchmark passages inside documents.

``queries`` applies them to the standard tables.
"""
