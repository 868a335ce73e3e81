"""Business analyses: locations, categories, attributes, traffic and competitors."""
