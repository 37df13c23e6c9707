"""Prepare text corpora for language model training.

The operators take and return DataFrames; ``queries`` applies each to a directory of tables. This
package also requires tokenizers, xxhash and pyahocorasick. Nothing else in the library imports it.
"""
