"""Individual pipeline stages that can be run in isolation.

Use them to debug a published metric by inspecting each stage's output for the same input.
"""
