"""Reports for the sales team: conversion, losses, flow between stages, stock, outcomes and routes."""
