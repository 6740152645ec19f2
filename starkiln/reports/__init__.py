"""Marts and reports built on the denormalized star (``star_join``) or the silver order lines, stored or derived."""
