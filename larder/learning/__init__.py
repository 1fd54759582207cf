"""Models that impute missing catalogue values or cluster products."""
