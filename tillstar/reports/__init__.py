"""Business reports over the star.

Each takes a session and a source, which is a warehouse folder, a folder of raw extracts or a
``Star``. Revenue is quantity times the product's current price, summed exactly.
"""
