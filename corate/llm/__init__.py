"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column (``html`` for web pages). Unless documented
otherwise, an operator returns one row per input row, including duplicates. It passes through all
other columns and overwrites any that share a name with one of its output columns.
"""

from corate.llm.bpe import decode_ids, encode_texts
from corate.llm.html_text import extract_main_text, fit_block_labeller
from corate.llm.language import fit_language_model, identify_languages
from corate.llm.mixing import MixSettings, mix_sources, with_copy_counts
from corate.llm.packing import pack_documents
from corate.llm.prefix_trie import PrefixTrie, build_prefix_trie
from corate.llm.quality_rules import apply_quality_rules, order_rules
from corate.llm.quality_votes import fit_quality_model, score_quality
from corate.llm.repeats import cut_passages, remove_repeats, repeat_groups
from corate.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from corate.llm.structure_repair import repair_conversations
from corate.llm.token_files import read_token_files, write_token_files
from corate.llm.top_scores import top_inner_products

__all__ = [
    "MixSettings",
    "PrefixTrie",
    "SimHash",
    "apply_quality_rules",
    "build_prefix_trie",
    "cut_passages",
    "decode_ids",
    "drop_near_duplicates",
    "encode_texts",
    "extract_main_text",
    "fit_block_labeller",
    "fit_language_model",
    "fit_quality_model",
    "identify_languages",
    "mix_sources",
    "near_duplicate_groups",
    "order_rules",
    "pack_documents",
    "read_token_files",
    "remove_repeats",
    "repair_conversations",
    "repeat_groups",
    "score_quality",
    "top_inner_products",
    "with_copy_counts",
    "write_token_files",
]
