"""Brute-force reference implementations for verifying the optimized operators."""


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def components(edges):
    """Return the connected components as sets of nodes, excluding nodes that have only self-loops."""
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def groups(member_labels):
    """Group ``(member, label)`` pairs by label and return the sets of members."""
    members_by_label = {}
    for member, label in member_labels:
        members_by_label.setdefault(label, set()).add(member)
    return set(map(frozenset, members_by_label.values()))


def max_matching_size(left_nodes, right_nodes, can_match):
    """Return the size of a maximum bipartite matching, computed with augmenting paths."""
    left_by_right = {}

    def try_augment(left, visited):
        for right in range(len(right_nodes)):
            if right not in visited and can_match(left_nodes[left], right_nodes[right]):
                visited.add(right)
                if right not in left_by_right or try_augment(
                    left_by_right[right], visited
                ):
                    left_by_right[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in range(len(left_nodes)))
