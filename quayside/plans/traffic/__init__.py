"""Analyses of port traffic: congestion, voyages, commodities and trade networks."""
