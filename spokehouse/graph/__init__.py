"""Iterative graph algorithms on the network of stations and routes."""
