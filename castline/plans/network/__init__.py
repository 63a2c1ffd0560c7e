"""Graph analysis of subscriptions. Subscription status, level and duplicates are ignored."""
