"""Preparing large text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; ``corpus_queries`` applies
them to the standard tables (``documents``, ``pages``, ``benchmark``, ``labels``,
``embeddings``).  Nothing else in the library imports this sub-package.

* ``personal_data``   -- find and redact personal identifiers, learning new contexts
* ``simhash``         -- near-duplicate groups by fingerprint bit distance
* ``main_text``       -- article text of web pages
* ``bpe``             -- byte-pair encoding and decoding
* ``preferences``     -- prompt, chosen and rejected completions from conversation pairs
* ``vector_search``   -- nearest neighbours over one-bit codes
* ``fixity``          -- locate damaged records between archive replicas
* ``url_filter``      -- URL rules and exact membership by a cascade of Bloom filters
* ``decontaminate``   -- benchmark passages inside training documents
* ``quality``         -- quality classifier over character n-grams
* ``inner_product_search`` -- vectors with the highest integer inner products, exactly
* ``lexical_search``  -- documents that rank highest for the terms of each query text
* ``source_divergence`` -- how the sources of a language differ in their words
* ``terms``           -- terms of texts, used by the two modules above
* ``components``      -- connected components, used by ``simhash``
"""
