"""DataFrame-to-DataFrame operators: cleaning, gold, marts, checks, serving."""
