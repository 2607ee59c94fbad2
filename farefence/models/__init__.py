"""Fitted and iterative models of prices, demand and operators."""
