"""Review and tip analyses: trends over time, author activity and word usage."""
