"""Models trained on the warehouse: service categories, owner matches, turnaround and churn."""
