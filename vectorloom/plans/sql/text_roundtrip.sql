SELECT line AS value FROM corpus_lines
