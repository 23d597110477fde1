"""Document toxicity scoring with dense lexicon-based features and calibrated boosted trees."""
