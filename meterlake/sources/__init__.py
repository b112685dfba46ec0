"""Readers and writers for the lake layers, the warehouse and the trip feed."""
