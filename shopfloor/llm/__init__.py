"""Preparing text corpora for language-model training.

Each module holds one job, usable on any DataFrame with the columns it
names, and the query that runs it over a folder of tables:

* ``language``        -- language identification
* ``quality``         -- line-level text quality
* ``toxicity``        -- toxic text
* ``near_copies``     -- near duplicates by SimHash fingerprint
* ``vector_links``    -- near duplicates by embedding
* ``nearest_vectors`` -- approximate nearest neighbours of embeddings
* ``benchmark_leaks`` -- benchmark questions inside documents
* ``licences``        -- licence notices inside documents
* ``page_text``       -- main text of web pages
* ``web_archive``     -- seekable WARC bundles
* ``packing``         -- token sequences of fixed length
* ``ranked_search``   -- documents that best match the words of queries
* ``manifest``        -- Merkle tree over a table, with proofs

``samples`` and ``components`` hold what several of them share.
"""
