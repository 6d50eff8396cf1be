"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames:

    quality_rules        ordered cascade of cheap text quality rules
    compression_quality  quality score from class-specific zstandard dictionaries
    balanced_shards      byte-balanced shards by differencing
    byte_bpe             byte-level BPE encoding and decoding
    exact_dedup          exact duplicates by content-defined chunk recipes
    packing              order-preserving packing into training sequences
    toxicity             toxicity score of deobfuscated text
    jaccard_join         exact word-shingle similarity join and its components
    line_dedup           removal of repeated multi-line passages
    hard_negatives       hard negatives for embedding models by cover trees
    tokenizer_alignment  which tokens of two tokenizers end together
    html_extraction      main text of web pages by a tree-structured model
    page_layouts         labelled pages that this model is fitted on
    preference_format    paired prompt and completion records from conversations

``jobs`` applies them to a folder of tables. Nothing outside this subpackage
imports it.
"""
