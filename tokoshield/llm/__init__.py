"""Jobs that turn a raw text corpus into training data: language
identification, near-duplicate and repeated-passage removal, benchmark
decontamination, secret scanning, token counts, sequence packing, quality and
language-model scores, and vector search."""
