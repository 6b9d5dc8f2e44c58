"""Shipwreck passenger survival prediction with decision trees and random forests."""
