"""A relational sales database of customers, orders and parts."""
