"""Operators that prepare text for training language models.

Each module holds one operator with its general interface and the job that
applies it to the landed ``documents``, ``pages`` or ``conversations`` table:

* ``chat_windows``     - conversations formatted into token-budgeted windows with a loss mask.
* ``quality_model``    - kernel ridge quality scores with isotonic calibration.
* ``piece_codec``      - encoding and decoding with SentencePiece vocabularies.
* ``near_duplicates``  - SimHash fingerprints, links within a bit distance, connected groups.
* ``decontamination``  - passages of benchmark items found in documents.
* ``token_files``      - token ids in Huffman-coded blocks.
* ``fixity``           - comparison of WARC replicas through hash trees.
* ``token_counts``     - token counts per document.
* ``secret_scan``      - credentials found in texts.
* ``quality_rules``    - documents that stand out from others of their language and source.
* ``centroids``        - vectors clustered around centroids, exactly.
* ``spelling_variants`` - words that differ by one letter, with their most frequent spelling.
* ``context_model``    - how likely texts are under a context tree of the other texts.
"""
