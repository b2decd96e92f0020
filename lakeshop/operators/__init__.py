"""Table operators: Silver transforms, type-2 merges, facts, the mart, quality,
profiles, sampling, demand models, synthesis and reports."""
