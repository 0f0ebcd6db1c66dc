"""Text corpus preprocessing for language model training.

| Module              | Purpose                                                          |
| ------------------- | ---------------------------------------------------------------- |
| ``site_templates``  | Extracts main text from web pages, removing site boilerplate     |
| ``repeated_text``   | Removes lines and passages duplicated from earlier documents     |
| ``quality``         | Learns a calibrated quality score from labelled documents        |
| ``fuzzy_lines``     | Removes near-duplicate lines                                     |
| ``mixing``          | Samples sources so that word counts match target weights         |
| ``simhash``         | Groups near-duplicate documents                                  |
| ``syncmers``        | Fingerprints texts and locates shared passages                   |
| ``packing``         | Packs documents into training sequences of several lengths       |
| ``embedding_links`` | Groups near-duplicate embeddings by cosine similarity            |
| ``token_counts``    | Counts tokens with a SentencePiece model                         |

Documents have ``doc_id`` and ``text`` columns, and null text is treated as empty. Operators that
add columns pass all other columns through, but overwrite any input column with the same name as an
output column. Empty input produces an empty result with the usual schema.
"""
